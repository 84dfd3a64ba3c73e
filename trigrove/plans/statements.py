"""The jobs of ``trigrove.plans.jobs`` stated as plain SQL (DuckDB dialect).

Each constant is a self-contained statement over the corpus tables registered
as views under their own names. They state what a job returns, in the most
direct way, and serve as independent checks of the Spark plans. They build the
class table by a join instead of an unpivot, so they do not mirror the plans.
"""

from __future__ import annotations

# A strict base-10 integer: optional ASCII white space around one optional sign
# and digits.
_STRICT_INT = r"'^[ \t\n\x0B\f\r]*[+-]?[0-9]+[ \t\n\x0B\f\r]*$'"
_ASCII_WS = "chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)"


def _strict(expr: str, sql_type: str) -> str:
    return (
        f"CASE WHEN regexp_matches({expr}, {_STRICT_INT}) "
        f"THEN TRY_CAST(trim({expr}, {_ASCII_WS}) AS {sql_type}) END"
    )


def _field(i: int) -> str:
    """Field ``i`` (0-based) of a tab-delimited value, null when absent."""
    return (
        f"CASE WHEN len(string_split(value, chr(9))) > {i} "
        f"THEN string_split(value, chr(9))[{i + 1}] END"
    )


def _is_trigram(col: str = "ngram") -> str:
    return f"len(string_split(rtrim({col}, ' '), ' ')) = 3"


def _fold(seed: int = 42, unit: str = "unit") -> str:
    return f"(substr(md5('{seed}|' || coalesce({unit}, '') || '|' || ngram), 1, 1) >= '8')::INTEGER"


RECORDS_OF_CORPUS_TABLE = """
recs AS (
  SELECT ngram, CAST(year AS VARCHAR) AS unit, match_count AS occurrences FROM ngram_records
)"""

PARSED_LINES = f"""
parsed AS (
  SELECT shard_id, byte_offset, coalesce({_field(0)}, '') AS ngram, {_field(1)} AS unit,
         {_strict(_field(2), "BIGINT")} AS occurrences
  FROM ngram_lines
)"""

RECORDS_OF_LINES = PARSED_LINES + """,
recs AS (SELECT ngram, unit, occurrences FROM parsed)"""

RECORDS_OF_DOCUMENTS = """
tok AS (
  SELECT doc_id, regexp_extract_all(text, '[^ \t\n\r\f]+') AS w FROM documents
), grams AS (
  SELECT doc_id, unnest(list_transform(range(1, len(w) - 1),
         lambda i: w[i] || ' ' || w[i + 1] || ' ' || w[i + 2])) AS ngram
  FROM tok WHERE len(w) >= 3
), recs AS (
  SELECT ngram, doc_id::VARCHAR AS unit, count(*)::BIGINT AS occurrences FROM grams GROUP BY ALL
)"""


def _chain(records_cte: str, seed: int | str = 42, by: tuple[str, ...] = ()) -> str:
    """CTEs from ``recs`` to ``model``: folded, counts, total, stats, joined,
    probs and the unordered model, each within the groups of ``by``.

    ``seed`` is a number or the name of a column of ``recs``.
    """
    g = "".join(f"{c}, " for c in by)
    seed_text = f"'{seed}'" if isinstance(seed, int) else f"CAST({seed} AS VARCHAR)"
    fold = f"(substr(md5({seed_text} || '|' || coalesce(unit, '') || '|' || ngram), 1, 1) >= '8')::INTEGER"

    def same(a: str, b: str, cols=by) -> str:
        return "".join(f" AND {a}.{c} IS NOT DISTINCT FROM {b}.{c}" for c in cols)

    return f"""WITH {records_cte},
folded AS (
  SELECT *, {fold} AS fold FROM recs
  WHERE {_is_trigram()} AND occurrences IS NOT NULL
), counts AS (
  SELECT {g}ngram, coalesce(sum(occurrences) FILTER (WHERE fold = 0), 0)::BIGINT AS c0,
                coalesce(sum(occurrences) FILTER (WHERE fold = 1), 0)::BIGINT AS c1
  FROM folded GROUP BY {g}ngram
), total AS (
  SELECT {g}coalesce(sum(c0 + c1), 0)::BIGINT AS n_total FROM counts {"GROUP BY " + ", ".join(by) if by else ""}
), stats AS (
  SELECT {"".join(f"coalesce(a.{c}, b.{c}) AS {c}, " for c in by)}coalesce(a.r, b.r) AS r,
         nr0, nr1, tr01, tr10
  FROM (SELECT {g}c0 AS r, count(*)::BIGINT AS nr0, sum(c1)::BIGINT AS tr01 FROM counts GROUP BY {g}c0) a
  FULL JOIN (SELECT {g}c1 AS r, count(*)::BIGINT AS nr1, sum(c0)::BIGINT AS tr10 FROM counts GROUP BY {g}c1) b
  ON a.r = b.r{same("a", "b")}
), joined AS (
  SELECT {"".join(f"k.{c}, " for c in by)}ngram, c0, c1, c0 + c1 AS r, nr0, nr1, tr01, tr10
  FROM counts k JOIN stats s ON s.r = k.c0 + k.c1{same("k", "s")}
  WHERE nr0 IS NOT NULL AND nr1 IS NOT NULL
), probs AS (
  SELECT {"".join(f"j.{c}, " for c in by)}ngram,
         (tr01 + tr10) / (n_total::DOUBLE * (nr0 + nr1)) AS prob
  FROM joined j JOIN total t ON true{same("j", "t")}
  WHERE n_total <> 0
), model AS (
  SELECT {g}split_part(ngram, ' ', 1) || ' ' || split_part(ngram, ' ', 2) AS prefix,
         split_part(ngram, ' ', 3) AS w3, prob, ngram
  FROM probs
)
"""


MODEL_FROM_RECORDS = _chain(RECORDS_OF_CORPUS_TABLE) + "SELECT prefix, w3, prob FROM model"
MODEL_FROM_LINES = _chain(RECORDS_OF_LINES) + "SELECT prefix, w3, prob FROM model"
MODEL_FROM_DOCUMENTS = _chain(RECORDS_OF_DOCUMENTS) + "SELECT prefix, w3, prob FROM model"

FOLD_COUNTS_OF_LINES = _chain(RECORDS_OF_LINES) + "SELECT ngram, c0, c1 FROM counts"
CLASS_STATS_LONG = _chain(RECORDS_OF_CORPUS_TABLE) + """
SELECT r, stat, value FROM (
  SELECT r, 'nr0' AS stat, nr0 AS value FROM stats UNION ALL
  SELECT r, 'nr1', nr1 FROM stats UNION ALL
  SELECT r, 'tr01', tr01 FROM stats UNION ALL
  SELECT r, 'tr10', tr10 FROM stats
) WHERE value IS NOT NULL"""
JOINED_WITH_CLASS_STATS = _chain(RECORDS_OF_CORPUS_TABLE) + "SELECT * FROM joined"
TRIGRAM_PROBABILITIES = _chain(RECORDS_OF_CORPUS_TABLE) + "SELECT ngram, prob FROM probs"
NUMBERED_MODEL = _chain(RECORDS_OF_CORPUS_TABLE) + """
SELECT prefix, w3, prob, row_number() OVER (ORDER BY prefix, prob DESC, w3)::BIGINT AS pos
FROM model"""

PARSED_RECORDS = f"""WITH {PARSED_LINES}
SELECT shard_id, byte_offset, ngram, unit, occurrences FROM parsed"""

KEPT_CORPUS_ROWS = f"SELECT * FROM ngram_records WHERE {_is_trigram()}"

FOLDED_CORPUS_ROWS = f"""
SELECT shard_id, line_no, ngram, year, match_count, {_fold(42, "CAST(year AS VARCHAR)")} AS fold
FROM ngram_records WHERE {_is_trigram()} AND match_count IS NOT NULL"""

FOLD_COUNTS = _chain(RECORDS_OF_CORPUS_TABLE) + "SELECT ngram, c0, c1 FROM counts"
CORPUS_TOTAL = _chain(RECORDS_OF_CORPUS_TABLE) + "SELECT n_total FROM total"
FREQUENCY_OF_FREQUENCIES = _chain(RECORDS_OF_CORPUS_TABLE) + """
SELECT 0 AS fold, c0 AS r, count(*)::BIGINT AS nr FROM counts GROUP BY c0
UNION ALL SELECT 1, c1, count(*)::BIGINT FROM counts GROUP BY c1"""
HELDOUT_MASS = _chain(RECORDS_OF_CORPUS_TABLE) + """
SELECT 0 AS fold, c0 AS r, sum(c1)::BIGINT AS tr FROM counts GROUP BY c0
UNION ALL SELECT 1, c1, sum(c0)::BIGINT FROM counts GROUP BY c1"""
CLASS_STATS_WIDE = _chain(RECORDS_OF_CORPUS_TABLE) + "SELECT * FROM stats"
COMPLETE_CLASSES = _chain(RECORDS_OF_CORPUS_TABLE) + """
SELECT * FROM stats WHERE nr0 IS NOT NULL AND nr1 IS NOT NULL AND tr01 IS NOT NULL AND tr10 IS NOT NULL"""
TRIGRAM_PREFIXES = _chain(RECORDS_OF_CORPUS_TABLE) + """
SELECT ngram, split_part(ngram, ' ', 1) || ' ' || split_part(ngram, ' ', 2) AS prefix,
       split_part(ngram, ' ', 3) AS w3
FROM counts"""
DOCUMENT_RECORDS = f"WITH {RECORDS_OF_DOCUMENTS} SELECT ngram, unit, occurrences FROM recs"

UNSCORED_TRIGRAMS = _chain(RECORDS_OF_CORPUS_TABLE) + """
SELECT ngram, c0, c1, c0 + c1 AS r,
       CASE WHEN s.nr0 IS NULL AND s.nr1 IS NULL THEN 'no_fold' ELSE 'one_fold' END AS reason
FROM counts LEFT JOIN stats s ON s.r = c0 + c1
WHERE s.nr0 IS NULL OR s.nr1 IS NULL"""

CONDITIONAL_PROBABILITY = _chain(RECORDS_OF_CORPUS_TABLE) + """
SELECT prefix, w3, prob,
       CASE WHEN sum(prob) OVER (PARTITION BY prefix) <> 0
            THEN prob / sum(prob) OVER (PARTITION BY prefix) END AS cond_prob
FROM model"""

NEXT_WORD_TOP3 = _chain(RECORDS_OF_CORPUS_TABLE) + """, best AS (
  SELECT prefix, w3, max(prob) AS prob FROM model GROUP BY prefix, w3
), ranked AS (
  SELECT prefix, w3, prob, row_number() OVER (PARTITION BY prefix ORDER BY prob DESC, w3) AS rank
  FROM best
)
SELECT prefix, rank::INTEGER AS rank, w3, prob FROM ranked WHERE rank <= 3"""

PER_FOLD_ESTIMATE = _chain(RECORDS_OF_CORPUS_TABLE) + """
SELECT ngram, (a.tr01 / a.nr0 + b.tr10 / b.nr1) / n_total::DOUBLE AS prob
FROM counts JOIN stats a ON a.r = c0 JOIN stats b ON b.r = c1, total
WHERE n_total <> 0"""

CLASS_PROBABILITIES = _chain(RECORDS_OF_CORPUS_TABLE) + """, per_total AS (
  SELECT c0 + c1 AS r, count(*)::BIGINT AS n FROM counts GROUP BY ALL
)
SELECT s.r, nr0, nr1, tr01, tr10, (tr01 + tr10) / (n_total::DOUBLE * (nr0 + nr1)) AS prob,
       coalesce(p.n, 0)::BIGINT AS n_scored
FROM stats s LEFT JOIN per_total p ON p.r = s.r, total
WHERE nr0 IS NOT NULL AND nr1 IS NOT NULL AND n_total <> 0"""

CLASS_ESTIMATE_AGREEMENT = _chain(RECORDS_OF_CORPUS_TABLE) + """
SELECT r, nr0, nr1, tr01 / nr0 AS expected_0, tr10 / nr1 AS expected_1,
       (tr01 + tr10) / (nr0 + nr1) AS expected_deleted,
       CASE WHEN tr10 <> 0 THEN (tr01 / nr0) / (tr10 / nr1) END AS fold_ratio
FROM stats
WHERE nr0 IS NOT NULL AND nr1 IS NOT NULL"""

MODEL_FROM_LINES_RESUMED = MODEL_FROM_RECORDS

CONVERTED_LINES = f"""
SELECT shard_id, byte_offset, coalesce({_field(0)}, '') AS ngram,
       {_strict(_field(1), "INTEGER")} AS year,
       {_strict(_field(2), "BIGINT")} AS match_count,
       {_strict(_field(3), "BIGINT")} AS page_count,
       {_strict(_field(4), "BIGINT")} AS volume_count
FROM ngram_lines"""

LINE_STATUS = f"""
SELECT shard_id, byte_offset,
       CASE WHEN value = '' THEN 'empty'
            WHEN NOT ({_is_trigram(f"coalesce({_field(0)}, '')")}) THEN 'not_trigram'
            WHEN ({_strict(_field(2), "BIGINT")}) IS NULL THEN 'bad_count'
            ELSE 'ok' END AS status
FROM ngram_lines"""

QUARANTINED_CORPUS_ROWS = f"""
SELECT DISTINCT shard_id, line_no, ngram,
       CASE WHEN NOT ({_is_trigram()}) THEN 'not_trigram' ELSE 'null_count' END AS reason
FROM ngram_records
WHERE NOT ({_is_trigram()}) OR match_count IS NULL"""

DEDUPED_CORPUS_ROWS = "SELECT DISTINCT * FROM ngram_records"

SHARD_AUDIT = """
WITH present AS (
  SELECT shard_id, 'records' AS layout, count(*) AS n FROM ngram_records GROUP BY shard_id
  UNION ALL
  SELECT shard_id, 'lines', count(*) FROM ngram_lines GROUP BY shard_id
)
SELECT s.shard_id, s.layout, coalesce(p.n, 0)::BIGINT AS actual_rows, s.declared_rows,
       CASE WHEN s.declared_rows IS NULL THEN NULL
            ELSE s.declared_rows <> coalesce(p.n, 0) END AS mismatch,
       EXISTS (SELECT 1 FROM corpus_shards o
               WHERE o.uri = s.uri AND (o.delivered_at < s.delivered_at
                     OR (o.delivered_at = s.delivered_at AND o.shard_id < s.shard_id))) AS resent
FROM corpus_shards s LEFT JOIN present p ON p.shard_id = s.shard_id AND p.layout = s.layout"""

CURRENT_CORPUS_ROWS = """
SELECT DISTINCT ON (r.ngram, r.year) r.ngram, r.year, r.match_count, r.page_count,
       r.volume_count, r.shard_id
FROM ngram_records r
LEFT JOIN corpus_shards s ON s.shard_id = r.shard_id
LEFT JOIN corpus_versions v ON v.version_id = s.version_id
ORDER BY r.ngram, r.year, v.released_at DESC NULLS LAST, s.delivered_at DESC NULLS LAST,
         r.shard_id DESC, r.line_no DESC"""

INCREMENTAL_COUNTS = f"""
WITH stored AS ({FOLD_COUNTS}), delivered AS ({FOLD_COUNTS_OF_LINES})
SELECT ngram, sum(c0)::BIGINT AS c0, sum(c1)::BIGINT AS c1
FROM (SELECT * FROM stored UNION ALL SELECT * FROM delivered) GROUP BY ngram"""

FOLD_BALANCE = f"""
WITH f AS ({FOLDED_CORPUS_ROWS}), folds AS (SELECT unnest([0, 1]) AS fold)
SELECT folds.fold, count(f.fold)::BIGINT AS n_records,
       coalesce(sum(f.match_count), 0)::BIGINT AS occurrences,
       count(DISTINCT f.ngram)::BIGINT AS n_trigrams
FROM folds LEFT JOIN f ON f.fold = folds.fold GROUP BY folds.fold"""

MODEL_INVARIANTS = _chain(RECORDS_OF_CORPUS_TABLE) + """, c AS (
  SELECT count(*)::BIGINT AS n_trigrams, coalesce(sum(c0), 0)::BIGINT AS sum_c0,
         coalesce(sum(c1), 0)::BIGINT AS sum_c1 FROM counts
), s AS (
  SELECT coalesce(sum(coalesce(nr0, 0)), 0) AS s_nr0, coalesce(sum(coalesce(nr1, 0)), 0) AS s_nr1,
         coalesce(sum(coalesce(tr01, 0)), 0) AS s_tr01, coalesce(sum(coalesce(tr10, 0)), 0) AS s_tr10,
         coalesce(sum(r * coalesce(nr0, 0)), 0) AS s_rnr0, coalesce(sum(r * coalesce(nr1, 0)), 0) AS s_rnr1
  FROM stats
)
SELECT n_trigrams, n_total, sum_c0, sum_c1,
       s_nr0 = n_trigrams AND s_nr1 = n_trigrams AS nr_ok,
       s_tr01 = sum_c1 AND s_tr10 = sum_c0 AS tr_ok,
       sum_c0 + sum_c1 = n_total AS mass_ok,
       s_rnr0 = sum_c0 AND s_rnr1 = sum_c1 AS r_ok
FROM c, total, s"""

TRIGRAM_TOTALS = f"""
SELECT ngram, coalesce(sum(match_count), 0)::BIGINT AS occurrences, count(*)::BIGINT AS n_rows,
       min(year)::INTEGER AS first_year, max(year)::INTEGER AS last_year
FROM ngram_records WHERE {_is_trigram()} GROUP BY ngram"""

TOP_TRIGRAMS = f"""
WITH t AS ({TRIGRAM_TOTALS})
SELECT rank::INTEGER AS rank, ngram, occurrences FROM (
  SELECT ngram, occurrences, row_number() OVER (ORDER BY occurrences DESC, ngram) AS rank FROM t
) WHERE rank <= 100"""

CONTEXT_FANOUT = _chain(RECORDS_OF_CORPUS_TABLE) + """
SELECT split_part(k.ngram, ' ', 1) || ' ' || split_part(k.ngram, ' ', 2) AS prefix,
       count(*)::BIGINT AS n_trigrams, sum(c0 + c1)::BIGINT AS occurrences,
       count(p.ngram)::BIGINT AS n_scored
FROM counts k LEFT JOIN probs p ON p.ngram = k.ngram
GROUP BY 1"""

RECORDS_OF_YEARS = """
recs AS (
  SELECT ngram, CAST(year AS VARCHAR) AS unit, match_count AS occurrences FROM ngram_records
  WHERE year BETWEEN 1900 AND 1999
)"""
MODEL_FOR_YEARS = _chain(RECORDS_OF_YEARS) + "SELECT prefix, w3, prob FROM model"

RECORDS_PER_VERSION = """
recs AS (
  SELECT s.version_id, ngram, CAST(year AS VARCHAR) AS unit, match_count AS occurrences
  FROM ngram_records r JOIN corpus_shards s ON s.shard_id = r.shard_id
)"""
MODEL_PER_VERSION = _chain(RECORDS_PER_VERSION, by=("version_id",)) + (
    "SELECT version_id, prefix, w3, prob FROM model"
)

RECORDS_OF_CURRENT_CORPUS = f"""
cur AS ({CURRENT_CORPUS_ROWS}),
recs AS (SELECT ngram, CAST(year AS VARCHAR) AS unit, match_count AS occurrences FROM cur)"""
MODEL_CURRENT_CORPUS = _chain(RECORDS_OF_CURRENT_CORPUS) + "SELECT prefix, w3, prob FROM model"

RECORDS_BEFORE_AND_AFTER = """
recs AS (
  SELECT 1 AS side, ngram, CAST(year AS VARCHAR) AS unit, match_count AS occurrences
  FROM ngram_records
  UNION ALL
  SELECT 0, ngram, CAST(year AS VARCHAR), match_count
  FROM ngram_records r JOIN corpus_shards s ON s.shard_id = r.shard_id
  WHERE s.delivered_at < TIMESTAMPTZ '2026-01-01 00:00:00+00'
)"""
MODEL_DELTA = _chain(RECORDS_BEFORE_AND_AFTER, by=("side",)) + """
SELECT ngram, max(prob) FILTER (WHERE side = 0) AS prob_before,
       max(prob) FILTER (WHERE side = 1) AS prob_after
FROM probs GROUP BY ngram"""

RECORDS_FIVE_SEEDS = """
recs AS (
  SELECT seed, ngram, CAST(year AS VARCHAR) AS unit, match_count AS occurrences
  FROM ngram_records, (SELECT unnest([1, 2, 3, 4, 5]) AS seed)
)"""
MULTI_SEED_ESTIMATE = _chain(RECORDS_FIVE_SEEDS, seed="seed", by=("seed",)) + """
SELECT ngram, count(*)::INTEGER AS n_scored, avg(prob) AS mean_prob, min(prob) AS min_prob,
       max(prob) AS max_prob
FROM probs GROUP BY ngram"""

RECORDS_OF_DOCUMENTS_BY_LANGUAGE = """
tok AS (
  SELECT doc_id, lang, regexp_extract_all(text, '[^ \t\n\r\f]+') AS w FROM documents
), grams AS (
  SELECT doc_id, lang, unnest(list_transform(range(1, len(w) - 1),
         lambda i: w[i] || ' ' || w[i + 1] || ' ' || w[i + 2])) AS ngram
  FROM tok WHERE len(w) >= 3
), recs AS (
  SELECT lang, ngram, doc_id::VARCHAR AS unit, count(*)::BIGINT AS occurrences
  FROM grams GROUP BY ALL
)"""
MODEL_PER_LANGUAGE = _chain(RECORDS_OF_DOCUMENTS_BY_LANGUAGE, by=("lang",)) + (
    "SELECT lang, prefix, w3, prob FROM model"
)

_REQUESTS = """, req AS (
  SELECT DISTINCT ON (request_id) request_id, next_word, lang,
         CASE WHEN context IS NULL THEN []::VARCHAR[]
              ELSE regexp_extract_all(context, '[^ \t\n\r\f]+') END AS w
  FROM predict_requests ORDER BY request_id
), keyed AS (
  SELECT request_id, next_word, lang, len(w) AS n_words,
         CASE WHEN len(w) >= 2 THEN w[len(w) - 1] || ' ' || w[len(w)] END AS prefix
  FROM req
), best AS (
  SELECT prefix, w3, max(prob) AS prob FROM model GROUP BY prefix, w3
), top3 AS (
  SELECT prefix, w3, row_number() OVER (PARTITION BY prefix ORDER BY prob DESC, w3) AS rank
  FROM best QUALIFY rank <= 3
), sugg AS (
  SELECT prefix, list(w3 ORDER BY rank) AS suggestions FROM top3 GROUP BY prefix
), answered AS (
  SELECT k.*, coalesce(s.suggestions, []::VARCHAR[]) AS suggestions
  FROM keyed k LEFT JOIN sugg s ON s.prefix = k.prefix
)"""

ANSWERED_REQUESTS = _chain(RECORDS_OF_CORPUS_TABLE) + _REQUESTS + """
SELECT request_id, suggestions FROM answered"""

PREDICTION_HIT_RATE = _chain(RECORDS_OF_CORPUS_TABLE) + _REQUESTS + """
SELECT lang, count(*)::BIGINT AS n_eval,
       count(*) FILTER (WHERE len(suggestions) > 0 AND suggestions[1] = next_word)::BIGINT AS hits_at_1,
       count(*) FILTER (WHERE list_contains(suggestions, next_word))::BIGINT AS hits_at_3
FROM answered WHERE next_word IS NOT NULL AND n_words >= 2 GROUP BY lang"""

REQUEST_COVERAGE = _chain(RECORDS_OF_CORPUS_TABLE) + _REQUESTS + """
SELECT count(*)::BIGINT AS n_eval,
       count(*) FILTER (WHERE prefix IN (SELECT prefix FROM model))::BIGINT AS n_prefix_known,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM model m
                                      WHERE m.prefix = answered.prefix AND m.w3 = answered.next_word))::BIGINT
         AS n_trigram_known
FROM answered WHERE next_word IS NOT NULL AND n_words >= 2"""

CORPUS_LINE_VALUES = "SELECT value FROM ngram_lines"

CORPUS_TOTAL_OF_LINES = _chain(RECORDS_OF_LINES) + "SELECT n_total FROM total"
CLASS_STATS_WIDE_OF_LINES = _chain(RECORDS_OF_LINES) + "SELECT * FROM stats"
QUARANTINED_LINES = f"""WITH {PARSED_LINES}
SELECT l.shard_id, l.byte_offset, l.value
FROM ngram_lines l JOIN parsed p ON p.shard_id = l.shard_id AND p.byte_offset = l.byte_offset
WHERE l.value <> '' AND {_is_trigram("p.ngram")} AND p.occurrences IS NULL"""
DISTINCT_REQUESTS = "SELECT DISTINCT * FROM predict_requests"

UNSCORED_MASS = _chain(RECORDS_OF_CORPUS_TABLE) + """, dropped AS (
  SELECT c0 + c1 AS r,
         CASE WHEN s.nr0 IS NULL AND s.nr1 IS NULL THEN 'no_fold' ELSE 'one_fold' END AS reason
  FROM counts LEFT JOIN stats s ON s.r = c0 + c1
  WHERE s.nr0 IS NULL OR s.nr1 IS NULL
)
SELECT reason, count(*)::BIGINT AS n_trigrams, sum(r)::BIGINT AS occurrences,
       CASE WHEN n_total <> 0 THEN sum(r) / n_total::DOUBLE END AS share_of_total
FROM dropped, total GROUP BY reason, n_total"""


def _java_double(col: str) -> str:
    """SQL for a non-negative double as Java prints it: DuckDB's text of a
    double has the shortest digits that read back; they are re-laid out as
    plain decimal for 1e-3 <= x < 1e7 and as d.dddE<n> otherwise."""
    s = f"CAST({col} AS VARCHAR)"
    mant = f"split_part({s}, 'e', 1)"
    ip = f"split_part({mant}, '.', 1)"
    fp = f"split_part({mant}, '.', 2)"
    sci_exp = f"CAST(split_part({s}, 'e', 2) AS INTEGER)"
    exp = (
        f"(CASE WHEN contains({s}, 'e') THEN {sci_exp} "
        f"WHEN {ip} <> '0' THEN length({ip}) - 1 "
        f"ELSE -(length({fp}) - length(ltrim({fp}, '0')) + 1) END)"
    )
    raw = f"(CASE WHEN {ip} <> '0' OR contains({s}, 'e') THEN {ip} || {fp} ELSE ltrim({fp}, '0') END)"
    digits = f"coalesce(nullif(rtrim({raw}, '0'), ''), '0')"
    plain = (
        f"(CASE WHEN {exp} >= 0 THEN rpad(left({digits}, {exp} + 1), CAST({exp} + 1 AS INTEGER), '0') || '.' || "
        f"coalesce(nullif(substr({digits}, {exp} + 2), ''), '0') "
        f"ELSE '0.' || repeat('0', CAST(-{exp} - 1 AS BIGINT)) || {digits} END)"
    )
    scientific = (
        f"left({digits}, 1) || '.' || coalesce(nullif(substr({digits}, 2), ''), '0') "
        f"|| 'E' || CAST({exp} AS VARCHAR)"
    )
    return (
        f"(CASE WHEN {col} = 0 THEN '0.0' "
        f"WHEN {col} >= 0.001 AND {col} < 10000000 THEN {plain} ELSE {scientific} END)"
    )


MODEL_TEXT_LINES = _chain(RECORDS_OF_CORPUS_TABLE) + (
    f"SELECT prefix || ' ' || w3 || chr(9) || {_java_double('prob')} AS value FROM model"
)

NEXT_WORD_LOG_LOSS = _chain(RECORDS_OF_CORPUS_TABLE) + _REQUESTS + """, cond AS (
  SELECT prefix, w3, prob / sum(prob) OVER (PARTITION BY prefix) AS cond_prob FROM model
), word_probs AS (
  SELECT prefix, w3, sum(cond_prob) AS p FROM cond GROUP BY prefix, w3
), scored AS (
  SELECT a.lang, w.p FROM answered a
  LEFT JOIN word_probs w ON w.prefix = a.prefix AND w.w3 = a.next_word
  WHERE a.next_word IS NOT NULL AND a.n_words >= 2
)
SELECT lang, count(*)::BIGINT AS n_eval, count(*) FILTER (WHERE p > 0)::BIGINT AS n_scored,
       avg(CASE WHEN p > 0 THEN -ln(p) END) AS mean_neg_log_prob
FROM scored GROUP BY lang"""

OVERLAPPING_FILES = """
WITH content AS (
  SELECT DISTINCT shard_id, ngram, year FROM ngram_records
), sizes AS (
  SELECT shard_id, count(*)::BIGINT AS n FROM content GROUP BY shard_id
), shared AS (
  SELECT a.shard_id AS shard_a, b.shard_id AS shard_b, count(*)::BIGINT AS n_shared
  FROM content a JOIN content b
    ON a.ngram = b.ngram AND a.year IS NOT DISTINCT FROM b.year AND a.shard_id < b.shard_id
  GROUP BY ALL
)
SELECT shard_a, shard_b, a.n AS n_a, b.n AS n_b, n_shared, n_shared / least(a.n, b.n)::DOUBLE AS overlap
FROM shared JOIN sizes a ON a.shard_id = shard_a JOIN sizes b ON b.shard_id = shard_b
WHERE n_shared / least(a.n, b.n)::DOUBLE >= 0.5"""

COUNTS_WITHOUT_RESENT_FILES = _chain(f"""
resent AS (SELECT shard_id FROM ({SHARD_AUDIT}) WHERE resent),
recs AS (
  SELECT ngram, CAST(year AS VARCHAR) AS unit, match_count AS occurrences FROM ngram_records
  WHERE shard_id NOT IN (SELECT shard_id FROM resent)
)""") + "SELECT ngram, c0, c1 FROM counts"

REQUESTS_WITH_BACKOFF = _chain(RECORDS_OF_CORPUS_TABLE) + _REQUESTS + """, pairs AS (
  SELECT split_part(ngram, ' ', 2) AS last, split_part(ngram, ' ', 3) AS word, sum(c0 + c1) AS n
  FROM counts GROUP BY ALL
), following AS (
  SELECT last, list(word ORDER BY n DESC, word) AS words FROM pairs GROUP BY last
), anywhere AS (
  SELECT list(word ORDER BY n DESC, word) AS words
  FROM (SELECT word, sum(n) AS n FROM pairs GROUP BY word ORDER BY n DESC, word LIMIT 9)
), options AS (
  SELECT a.request_id, unnest(a.suggestions) AS word, 2 AS level, unnest(range(len(a.suggestions))) AS place
  FROM answered a
  UNION ALL
  SELECT r.request_id, unnest(f.words[:9]), 1, unnest(range(len(f.words[:9])))
  FROM req r JOIN following f ON len(r.w) > 0 AND f.last = r.w[len(r.w)]
  UNION ALL
  SELECT r.request_id, unnest(x.words), 0, unnest(range(len(x.words))) FROM req r, anywhere x
), firsts AS (
  SELECT request_id, word, max(level) AS level, arg_max(place, level) AS place FROM options GROUP BY ALL
), chosen AS (
  SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY level DESC, place) AS rank
  FROM firsts QUALIFY rank <= 3
)
SELECT request_id, coalesce(list(word ORDER BY rank) FILTER (WHERE word IS NOT NULL), []) AS suggestions,
       coalesce(list(level ORDER BY rank) FILTER (WHERE word IS NOT NULL), [])::INTEGER[] AS levels
FROM req LEFT JOIN chosen USING (request_id) GROUP BY request_id"""

_TYPED = """
typed AS (
  SELECT DISTINCT ON (request_id) request_id, next_word,
         date_trunc('month', event_time)::DATE AS month, received_time,
         regexp_extract_all(coalesce(context, ''), '[^ \t\n\r\f]+') AS w
  FROM predict_requests ORDER BY request_id
), evaluated AS (
  SELECT *, w[len(w) - 1] || ' ' || w[len(w)] AS prefix FROM typed WHERE next_word IS NOT NULL AND len(w) >= 2
), months AS (
  SELECT DISTINCT month FROM evaluated UNION ALL SELECT NULL
), recs AS (
  SELECT month, ngram, CAST(year AS VARCHAR) AS unit, match_count AS occurrences FROM ngram_records, months
  UNION ALL
  SELECT m.month, prefix || ' ' || next_word, CAST(request_id AS VARCHAR), 1
  FROM evaluated e JOIN months m ON e.received_time < m.month
)"""
BACKTEST_OF_TYPING = _chain(_TYPED, by=("month",)) + """, best AS (
  SELECT month, prefix, w3, max(prob) AS prob FROM model GROUP BY ALL
), top3 AS (
  SELECT month, prefix, w3 FROM best
  QUALIFY row_number() OVER (PARTITION BY month, prefix ORDER BY prob DESC, w3) <= 3
), suggested AS (
  SELECT month, prefix, list(w3) AS words FROM top3 GROUP BY ALL
)
SELECT e.month, count(*)::BIGINT AS n_eval, count(b.words)::BIGINT AS base_answered,
       count(a.words)::BIGINT AS adapted_answered,
       count(*) FILTER (WHERE list_contains(b.words, next_word))::BIGINT AS base_hits,
       count(*) FILTER (WHERE list_contains(a.words, next_word))::BIGINT AS adapted_hits
FROM evaluated e
LEFT JOIN suggested b ON b.month IS NULL AND b.prefix = e.prefix
LEFT JOIN suggested a ON a.month = e.month AND a.prefix = e.prefix
GROUP BY e.month"""

PRUNED_MODEL = _chain(RECORDS_OF_CORPUS_TABLE) + """, words AS (
  SELECT prefix, w3, split_part(prefix, ' ', 2) AS last, sum(prob) AS prob FROM model WHERE prob > 0 GROUP BY ALL
), fallback AS (
  SELECT last, w3, sum(prob) / sum(sum(prob)) OVER (PARTITION BY last) AS q FROM words GROUP BY last, w3
), judged AS (
  SELECT w.*, q, prob / sum(prob) OVER (PARTITION BY prefix) AS cond_prob,
         (SELECT n_total FROM total) * prob * ln((1 - (sum(q) OVER (PARTITION BY prefix) - q)) / q) >= 50 AS kept
  FROM words w JOIN fallback f ON f.last = w.last AND f.w3 = w.w3
), weights AS (
  SELECT prefix, CASE WHEN bool_and(kept) THEN 0 ELSE
         sum(cond_prob) FILTER (WHERE NOT kept) / (1 - coalesce(sum(q) FILTER (WHERE kept), 0)) END AS backoff
  FROM judged GROUP BY prefix
)
SELECT prefix, w3, cond_prob, backoff FROM judged JOIN weights USING (prefix) WHERE kept"""

WORD_COMPLETIONS = _chain(RECORDS_OF_CORPUS_TABLE) + """, words AS (
  SELECT prefix, w3 AS word, max(prob) AS score FROM model GROUP BY ALL
  UNION ALL
  SELECT NULL, split_part(ngram, ' ', 3), sum(c0 + c1) FROM counts GROUP BY ALL
), begun AS (
  SELECT *, unnest(list_transform(range(1, length(word) + 1), lambda i: word[:i])) AS letters FROM words
)
SELECT prefix, letters, row_number() OVER (PARTITION BY prefix, letters ORDER BY score DESC, word)::INTEGER AS rank, word
FROM begun QUALIFY rank <= 3"""

CALIBRATION_ON_NEW_LINES = _chain(RECORDS_OF_CORPUS_TABLE) + """, known AS (
  SELECT ngram, prob, c0 + c1 AS r FROM probs JOIN counts USING (ngram)
), classes AS (
  SELECT r, count(*)::BIGINT AS n_trigrams, any_value(prob) AS prob FROM known GROUP BY r
), fresh AS (
  SELECT ngram, c0 + c1 AS n FROM (""" + FOLD_COUNTS_OF_LINES + """)
), seen AS (
  SELECT r, count(*)::BIGINT AS ngrams, sum(n)::BIGINT AS n FROM fresh LEFT JOIN known USING (ngram) GROUP BY r
)
SELECT coalesce(c.r, s.r) AS r, coalesce(c.n_trigrams, s.ngrams) AS n_trigrams, prob,
       coalesce(s.n, 0)::BIGINT AS new_occurrences,
       coalesce(s.n, 0) / ((SELECT sum(n) FROM fresh) * coalesce(c.n_trigrams, s.ngrams))::DOUBLE AS observed
FROM classes c FULL JOIN seen s ON s.r = c.r"""


NEXT_PHRASES = _chain(RECORDS_OF_CORPUS_TABLE) + """, mass AS (
  SELECT prefix, w3, sum(prob) AS mass FROM model WHERE prob > 0 GROUP BY ALL
), steps AS (
  SELECT prefix, w3, mass / sum(mass) OVER (PARTITION BY prefix) AS p, split_part(prefix, ' ', 2) || ' ' || w3 AS next
  FROM mass
), phrases AS (
  SELECT prefix, 1 AS n_words, [w3] AS phrase, p AS prob FROM steps
  UNION ALL
  SELECT a.prefix, 2, [a.w3, b.w3], a.p * b.p FROM steps a JOIN steps b ON b.prefix = a.next
  UNION ALL
  SELECT a.prefix, 3, [a.w3, b.w3, c.w3], a.p * (b.p * c.p)
  FROM steps a JOIN steps b ON b.prefix = a.next JOIN steps c ON c.prefix = b.next
)
SELECT prefix, n_words, phrase, prob FROM phrases
QUALIFY row_number() OVER (PARTITION BY prefix ORDER BY n_words DESC, round(prob, 14) DESC, phrase) = 1"""

CORRECTED_WORDS = _chain(RECORDS_OF_CORPUS_TABLE) + """, corpus AS (
  SELECT part AS known, sum(n)::BIGINT AS weight
  FROM (SELECT unnest(string_split(ngram, ' ')) AS part, c0 + c1 AS n FROM counts) WHERE part != '' GROUP BY part
), typed AS (
  SELECT word, count(DISTINCT request_id)::BIGINT AS n_requests
  FROM (SELECT request_id, unnest(regexp_extract_all(context, '[^ \\t\\n\\r]+')) AS word FROM predict_requests)
  WHERE word NOT IN (SELECT known FROM corpus) GROUP BY word
), alike AS (  -- one half of the word is as it was
  SELECT word, known, weight, length(word) // 2 - 1 AS half FROM typed JOIN corpus ON abs(length(word) - length(known)) <= 1
  WHERE half < 1 OR word[:half] = known[:half] OR right(word, half) = right(known, half)
), candidates AS (
  SELECT word, count(*)::BIGINT AS n_candidates, first(known ORDER BY weight DESC, known) AS correction
  FROM alike
  WHERE len(list_filter(range(0, length(word) + 1), lambda i: left(word, i) = left(known, i) AND (
    word[i + 2:] = known[i + 1:] AND length(word) > length(known)
    OR word[i + 1:] = known[i + 2:] AND length(word) < length(known)
    OR length(word) = length(known) AND word[i + 2:] = known[i + 2:]
    OR length(word) = length(known) AND word[i + 3:] = known[i + 3:]
       AND word[i + 1] = known[i + 2] AND word[i + 2] = known[i + 1]))) > 0
  GROUP BY word
)
SELECT word, n_requests, coalesce(n_candidates, 0)::BIGINT AS n_candidates, correction
FROM typed LEFT JOIN candidates USING (word)"""

KEYSTROKE_SAVINGS = _chain(RECORDS_OF_CORPUS_TABLE) + _REQUESTS + """, typed AS (
  SELECT lang, prefix, next_word FROM answered WHERE next_word IS NOT NULL AND n_words >= 2
), near AS (
  SELECT prefix, w3 AS word, max(prob) AS score FROM model WHERE prefix IN (SELECT prefix FROM typed) GROUP BY ALL
), far AS (
  SELECT split_part(ngram, ' ', 3) AS word, sum(c0 + c1) AS score FROM counts GROUP BY ALL
), begun AS (
  SELECT *, unnest(list_transform(range(0, length(next_word) + 1), lambda i: next_word[:i])) AS letters
  FROM (SELECT DISTINCT prefix, next_word FROM typed)
), far_offers AS (
  SELECT letters, word, score FROM (SELECT DISTINCT letters FROM begun) JOIN far ON starts_with(word, letters)
  QUALIFY row_number() OVER (PARTITION BY letters ORDER BY score DESC, word) <= 6
), offers AS (
  SELECT b.prefix, next_word, b.letters, word, 0 AS turn, score
  FROM begun b JOIN near n ON n.prefix = b.prefix AND starts_with(word, b.letters)
  UNION ALL
  SELECT b.prefix, next_word, b.letters, word, 1, score FROM begun b JOIN far_offers f ON f.letters = b.letters
  WHERE NOT EXISTS (SELECT 1 FROM near n WHERE n.prefix = b.prefix AND n.word = f.word)
), picked AS (
  SELECT prefix, next_word, min(length(letters)) + 1 AS strokes
  FROM (SELECT * FROM offers
        QUALIFY row_number() OVER (PARTITION BY prefix, next_word, letters ORDER BY turn, score DESC, word) <= 3)
  WHERE word = next_word GROUP BY ALL
)
SELECT lang, count(*)::BIGINT AS n_eval, sum(length(next_word))::BIGINT AS characters,
       sum(least(coalesce(strokes, length(next_word)), length(next_word)))::BIGINT AS keystrokes,
       CASE WHEN sum(length(next_word)) > 0 THEN 1 - sum(least(coalesce(strokes, length(next_word)), length(next_word)))
                                                       / sum(length(next_word)) END::DOUBLE AS saved
FROM typed LEFT JOIN picked USING (prefix, next_word) GROUP BY lang"""
