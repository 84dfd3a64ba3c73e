"""Every job with an exact result, against its SQL statement in DuckDB, on the
smallest tables and on the tables full of nulls, repeats and repeated keys."""

from __future__ import annotations

import pytest

from support import duck, rows_of, sql_rows
from trigrove.plans import jobs
from trigrove.plans import statements as sql

PAIRS = {
    "build_model_from_records": (jobs.build_model_from_records, sql.MODEL_FROM_RECORDS),
    "build_model_from_lines": (jobs.build_model_from_lines, sql.MODEL_FROM_LINES),
    "build_model_from_documents": (jobs.build_model_from_documents, sql.MODEL_FROM_DOCUMENTS),
    "split_to_groups": (jobs.split_to_groups, sql.FOLD_COUNTS_OF_LINES),
    "split_to_groups_total": (jobs.split_to_groups_total, sql.CORPUS_TOTAL_OF_LINES),
    "calculate_vars": (jobs.calculate_vars, sql.CLASS_STATS_LONG),
    "merge_groups_with_vars": (jobs.merge_groups_with_vars, sql.JOINED_WITH_CLASS_STATS),
    "calculate_prob": (jobs.calculate_prob, sql.TRIGRAM_PROBABILITIES),
    "sort_model_output": (jobs.sort_model_output, sql.NUMBERED_MODEL),
    "parse_records": (jobs.parse_records, sql.PARSED_RECORDS),
    "filter_trigrams": (jobs.filter_trigrams, sql.KEPT_CORPUS_ROWS),
    "assign_folds": (jobs.assign_folds, sql.FOLDED_CORPUS_ROWS),
    "count_by_fold": (jobs.count_by_fold, sql.FOLD_COUNTS),
    "corpus_total": (jobs.corpus_total, sql.CORPUS_TOTAL),
    "frequency_of_frequencies": (jobs.frequency_of_frequencies, sql.FREQUENCY_OF_FREQUENCIES),
    "heldout_mass": (jobs.heldout_mass, sql.HELDOUT_MASS),
    "pivot_class_stats": (jobs.pivot_class_stats, sql.CLASS_STATS_WIDE),
    "filter_complete_classes": (jobs.filter_complete_classes, sql.COMPLETE_CLASSES),
    "split_prefix": (jobs.split_prefix, sql.TRIGRAM_PREFIXES),
    "extract_document_records": (jobs.extract_document_records, sql.DOCUMENT_RECORDS),
    "unscored_trigrams": (jobs.unscored_trigrams, sql.UNSCORED_TRIGRAMS),
    "unscored_mass": (jobs.unscored_mass, sql.UNSCORED_MASS),
    "conditional_probability": (jobs.conditional_probability, sql.CONDITIONAL_PROBABILITY),
    "predict_next_word": (jobs.predict_next_word, sql.NEXT_WORD_TOP3),
    "per_fold_estimate": (jobs.per_fold_estimate, sql.PER_FOLD_ESTIMATE),
    "class_probability_table": (jobs.class_probability_table, sql.CLASS_PROBABILITIES),
    "class_estimate_agreement": (jobs.class_estimate_agreement, sql.CLASS_ESTIMATE_AGREEMENT),
    "resume_model_build": (jobs.resume_model_build, sql.MODEL_FROM_RECORDS),
    "write_model_text": (jobs.write_model_text, sql.MODEL_TEXT_LINES),
    "convert_lines_to_records": (jobs.convert_lines_to_records, sql.CONVERTED_LINES),
    "validate_corpus_lines": (jobs.validate_corpus_lines, sql.LINE_STATUS),
    "quarantine_bad_records": (jobs.quarantine_bad_records, sql.QUARANTINED_CORPUS_ROWS),
    "dedupe_loaded_records": (jobs.dedupe_loaded_records, sql.DEDUPED_CORPUS_ROWS),
    "audit_shard_deliveries": (jobs.audit_shard_deliveries, sql.SHARD_AUDIT),
    "merge_corpus_delivery": (jobs.merge_corpus_delivery, sql.CURRENT_CORPUS_ROWS),
    "incremental_count_update": (jobs.incremental_count_update, sql.INCREMENTAL_COUNTS),
    "fold_balance": (jobs.fold_balance, sql.FOLD_BALANCE),
    "model_invariants_check": (jobs.model_invariants_check, sql.MODEL_INVARIANTS),
    "trigram_totals": (jobs.trigram_totals, sql.TRIGRAM_TOTALS),
    "top_trigrams": (jobs.top_trigrams, sql.TOP_TRIGRAMS),
    "context_fanout": (jobs.context_fanout, sql.CONTEXT_FANOUT),
    "build_model_for_years": (jobs.build_model_for_years, sql.MODEL_FOR_YEARS),
    "build_model_per_version": (jobs.build_model_per_version, sql.MODEL_PER_VERSION),
    "build_model_current_corpus": (jobs.build_model_current_corpus, sql.MODEL_CURRENT_CORPUS),
    "model_delta": (jobs.model_delta, sql.MODEL_DELTA),
    "multi_seed_estimate": (jobs.multi_seed_estimate, sql.MULTI_SEED_ESTIMATE),
    "build_model_per_language": (jobs.build_model_per_language, sql.MODEL_PER_LANGUAGE),
    "answer_prediction_requests": (jobs.answer_prediction_requests, sql.ANSWERED_REQUESTS),
    "prediction_hit_rate": (jobs.prediction_hit_rate, sql.PREDICTION_HIT_RATE),
    "request_trigram_coverage": (jobs.request_trigram_coverage, sql.REQUEST_COVERAGE),
    "next_word_log_loss": (jobs.next_word_log_loss, sql.NEXT_WORD_LOG_LOSS),
    "find_overlapping_files": (jobs.find_overlapping_files, sql.OVERLAPPING_FILES),
    "withdraw_resent_files": (jobs.withdraw_resent_files, sql.COUNTS_WITHOUT_RESENT_FILES),
    "answer_requests_with_backoff": (jobs.answer_requests_with_backoff, sql.REQUESTS_WITH_BACKOFF),
    "backtest_learning_from_typing": (jobs.backtest_learning_from_typing, sql.BACKTEST_OF_TYPING),
    "complete_typed_word": (jobs.complete_typed_word, sql.WORD_COMPLETIONS),
    "prune_model": (jobs.prune_model, sql.PRUNED_MODEL),
    "calibrate_on_new_files": (jobs.calibrate_on_new_files, sql.CALIBRATION_ON_NEW_LINES),
    "measure_keystroke_savings": (jobs.measure_keystroke_savings, sql.KEYSTROKE_SAVINGS),
    "suggest_next_phrase": (jobs.suggest_next_phrase, sql.NEXT_PHRASES),
    "correct_typed_words": (jobs.correct_typed_words, sql.CORRECTED_WORDS),
}


@pytest.mark.parametrize("folder_name", ["small", "odd"])
@pytest.mark.parametrize("name", sorted(PAIRS))
def test_job_matches_statements(spark, request, folder_name, name):
    folder = request.getfixturevalue(folder_name)
    job, statement = PAIRS[name]
    df = job(spark, folder)
    cols, expected = sql_rows(duck(folder), statement)
    assert df.columns == cols
    assert rows_of(df) == expected


def test_document_model_size(spark, small):
    model = jobs.build_model_from_documents(spark, small)
    assert model.count() == 64827
    assert model.filter("prob = 0").count() == 30
