"""The command line runs the restartable build and resumes it."""

from __future__ import annotations

import os
import tempfile

import pytest
from support import rows_of
from trigrove.__main__ import main
from trigrove.plans import jobs
from trigrove.plans.runner import read_model_text
from trigrove.sources import tables


def test_build_and_resume(spark, small, capsys):
    out = os.path.join(tempfile.mkdtemp(prefix="trigrove-cli-"), "kb")
    main(["build", "--tables", small, "--source", "records", "--output", out])
    first = capsys.readouterr().out.strip().splitlines()[-1]
    main(["build", "--tables", small, "--source", "records", "--output", out])
    second = capsys.readouterr().out.strip().splitlines()[-1]
    n_total = jobs.corpus_total(spark, small).first()["n_total"]
    assert first.startswith(f"N={n_total} ") and first.endswith("reused=")
    assert second.endswith("reused=counts,class_stats,probs,model")
    model_path = first.split("model=")[1].split(" ")[0]
    assert rows_of(read_model_text(spark, model_path)) == rows_of(jobs.build_model_from_records(spark, small))


@pytest.mark.parametrize("layout", ["sequence", "text"])
def test_build_from_files(spark, small, capsys, layout):
    work = tempfile.mkdtemp(prefix="trigrove-cli-")
    lines = tables.corpus_lines(spark, small).select("value").dropna()
    if layout == "text":
        lines.write.text(f"{work}/lines")
    else:
        lines.rdd.map(lambda r: (0, r["value"])).saveAsSequenceFile(f"{work}/lines")
    main(["build", "--files", f"{work}/lines", "--layout", layout, "--output", f"{work}/kb"])
    said = capsys.readouterr().out.strip().splitlines()[-1]
    assert said.startswith(f"N={jobs.split_to_groups_total(spark, small).first()['n_total']} ")
    model = read_model_text(spark, said.split("model=")[1].split(" ")[0])
    assert rows_of(model) == rows_of(jobs.build_model_from_lines(spark, small))


def test_report(spark, small, capsys):
    main(["report", "--tables", small, "--job", "corpus_total"])
    assert str(jobs.corpus_total(spark, small).first()["n_total"]) in capsys.readouterr().out
