"""Decoding and validation of view and rating payloads.

Every record of a log ends up in exactly one of two places: the typed table
(``decode_views`` / ``decode_likes``) or the quarantine with a reason
(``rejected_views`` / ``rejected_likes``). Validation never stops the job unless the
caller asks for fail-fast (``assert_no_rejects``).

Payloads are decoded before the copies of a log position are removed, so the shuffle
that removes them carries typed columns, not raw JSON text; copies decode alike. As
copies are identical rows, removing them is a plain ``distinct`` on the typed columns:
a hash aggregate with map-side partial de-duplication.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinetally.functions import payloads as P


def _first_reason(*reasons):
    return F.coalesce(*reasons)


def _with_checks(log: DataFrame, members: dict, checks) -> DataFrame:
    """Parse each payload once, extract each member's type and value once, then
    evaluate all checks in a generator.

    The generator is a deliberate boundary: a filter on ``reason`` cannot be pushed
    below it, so the optimizer never re-inlines the parse or the extraction into the
    filter. Each step is a projection, where repeated sub-expressions are shared.
    """
    parsed = log.withColumn("_payload", P.parsed("value"))
    v = F.col("_payload")
    extracted = parsed.select("seq", "ts", "key", "value", "_payload",
                              *[c.alias(n) for n, c in members(v).items()])
    row = F.struct(*[expr.alias(name) for name, expr in checks(v).items()])
    return extracted.select("seq", "ts", "key", "value", F.inline(F.array(row)))


def _view_members(v, from_text=False):
    return {**P.member_columns(v, "_id", as_int32=True, from_text=from_text),
            **P.member_columns(v, "title", as_string=True),
            **P.member_columns(v, "view_category", as_string=True),
            **P.member_columns(v, "pct", as_number=True)}


def _view_checks(v):
    id_reason, id_value = P.id_checks(v, "_id")
    title_reason, title = P.string_checks(v, "title")
    cat_reason, category = P.string_checks(v, "view_category")
    reason = _first_reason(P.envelope_reason(F.col("value"), v), id_reason, title_reason,
                           cat_reason)
    return {"reason": reason, "_id": id_value, "title": title, "view_category": category,
            "pct": P.optional_number("pct")}


def _like_members(v, from_text=False):
    return {**P.member_columns(v, "_id", as_int32=True, from_text=from_text),
            **P.member_columns(v, "score", as_number=True, from_text=from_text)}


def _like_checks(v):
    id_reason, id_value = P.id_checks(v, "_id")
    score_reason, score = P.number_checks(v, "score")
    reason = _first_reason(P.envelope_reason(F.col("value"), v), id_reason, score_reason)
    return {"reason": reason, "_id": id_value, "score": score}


def validate_views(log: DataFrame, from_text: bool = False) -> DataFrame:
    """Envelope columns plus ``reason`` (NULL when the payload satisfies the view
    schema), ``_id``, ``title``, ``view_category`` and ``pct``. Copies are kept.
    ``from_text`` also takes an ``_id`` written as text."""
    return _with_checks(log, lambda v: _view_members(v, from_text), _view_checks)


def validate_likes(log: DataFrame, from_text: bool = False) -> DataFrame:
    """Envelope columns plus ``reason`` (NULL when valid), ``_id`` and ``score``.
    ``from_text`` also takes these two numbers written as text."""
    return _with_checks(log, lambda v: _like_members(v, from_text), _like_checks)


def accepted_views(validated: DataFrame, with_pct: bool = False) -> DataFrame:
    cols = ["seq", "ts", "key", "_id", "title", "view_category"] + (["pct"] if with_pct else [])
    return validated.where(F.col("reason").isNull()).select(*cols)


def accepted_likes(validated: DataFrame) -> DataFrame:
    return validated.where(F.col("reason").isNull()).select("seq", "ts", "key", "_id", "score")


def rejected(validated: DataFrame) -> DataFrame:
    return validated.where(F.col("reason").isNotNull()).select("seq", "ts", "key", "value",
                                                              "reason")


def decode_views(log: DataFrame, with_pct: bool = False) -> DataFrame:
    """Typed views, one row per record (replayed copies of a ``seq`` removed)."""
    return accepted_views(validate_views(log), with_pct).distinct()


def decode_likes(log: DataFrame) -> DataFrame:
    """Typed likes, one row per record (replayed copies of a ``seq`` removed)."""
    return accepted_likes(validate_likes(log)).distinct()


def rejected_views(log: DataFrame) -> DataFrame:
    """View records whose payload fails the view schema, with the first failed check."""
    return rejected(validate_views(log)).distinct()


def rejected_likes(log: DataFrame) -> DataFrame:
    """Rating records whose payload fails the like schema, with the first failed check."""
    return rejected(validate_likes(log)).distinct()


def assert_no_rejects(validated: DataFrame) -> DataFrame:
    """Fail-fast mode: the job errors on the first rejected record it meets."""
    msg = F.concat(F.lit("rejected record seq="), F.col("seq").cast("string"),
                   F.lit(": "), F.col("reason"))
    return validated.withColumn(
        "reason", F.when(F.col("reason").isNotNull(), F.raise_error(msg)).cast("string"))


# Reference SQL (DuckDB, over tables named view_log and like_log) stating the same
# validation rules independently, used by the tests.

_NUMERIC_JSON_TYPES = "('UBIGINT', 'BIGINT', 'HUGEINT', 'DOUBLE')"

VALIDATED_VIEWS_SQL = f"""
SELECT seq, ts, key, value,
       top_t = 'OBJECT'
       AND id_t IS NOT NULL AND id_v IS NOT NULL
       AND title_t = 'VARCHAR' AND cat_t = 'VARCHAR' AS ok,
       id_v AS _id,
       json_extract_string(j, '$.title') AS title,
       json_extract_string(j, '$.view_category') AS view_category,
       CASE WHEN json_type(j, '$.pct') IN {_NUMERIC_JSON_TYPES}
            THEN CAST(json_extract(j, '$.pct') AS DOUBLE) END AS pct
FROM (
  SELECT *, json_type(j) AS top_t, json_type(j, '$._id') AS id_t,
         json_type(j, '$.title') AS title_t, json_type(j, '$.view_category') AS cat_t,
         CASE WHEN json_type(j, '$._id') IN ('UBIGINT', 'BIGINT', 'HUGEINT')
                   THEN TRY_CAST(json_extract_string(j, '$._id') AS INTEGER)
              WHEN json_type(j, '$._id') = 'DOUBLE'
                   AND CAST(json_extract(j, '$._id') AS DOUBLE)
                       = floor(CAST(json_extract(j, '$._id') AS DOUBLE))
                   THEN TRY_CAST(CAST(json_extract(j, '$._id') AS DOUBLE) AS INTEGER)
         END AS id_v
  FROM (
    SELECT seq, ts, key, value,
           CASE WHEN value IS NOT NULL AND json_valid(value) THEN CAST(value AS JSON) END AS j
    FROM (SELECT DISTINCT seq, ts, key, value FROM view_log)
  )
)
"""

VALIDATED_LIKES_SQL = f"""
SELECT seq, ts, key, value,
       top_t = 'OBJECT' AND id_v IS NOT NULL AND score_t IN {_NUMERIC_JSON_TYPES} AS ok,
       id_v AS _id,
       CASE WHEN score_t IN {_NUMERIC_JSON_TYPES}
            THEN CAST(json_extract(j, '$.score') AS DOUBLE) END AS score
FROM (
  SELECT *, json_type(j) AS top_t, json_type(j, '$.score') AS score_t,
         CASE WHEN json_type(j, '$._id') IN ('UBIGINT', 'BIGINT', 'HUGEINT')
                   THEN TRY_CAST(json_extract_string(j, '$._id') AS INTEGER)
              WHEN json_type(j, '$._id') = 'DOUBLE'
                   AND CAST(json_extract(j, '$._id') AS DOUBLE)
                       = floor(CAST(json_extract(j, '$._id') AS DOUBLE))
                   THEN TRY_CAST(CAST(json_extract(j, '$._id') AS DOUBLE) AS INTEGER)
         END AS id_v
  FROM (
    SELECT seq, ts, key, value,
           CASE WHEN value IS NOT NULL AND json_valid(value) THEN CAST(value AS JSON) END AS j
    FROM (SELECT DISTINCT seq, ts, key, value FROM like_log)
  )
)
"""

DECODED_VIEWS_SQL = f"""
SELECT seq, ts, key, _id, title, view_category FROM ({VALIDATED_VIEWS_SQL}) WHERE ok
"""

DECODED_LIKES_SQL = f"""
SELECT seq, ts, key, _id, score FROM ({VALIDATED_LIKES_SQL}) WHERE ok
"""

REJECTED_VIEWS_SQL = f"""
SELECT seq, ts, key, value FROM ({VALIDATED_VIEWS_SQL}) WHERE ok IS NOT TRUE
"""

REJECTED_LIKES_SQL = f"""
SELECT seq, ts, key, value FROM ({VALIDATED_LIKES_SQL}) WHERE ok IS NOT TRUE
"""

CLASSIFIED_PROGRESS_SQL = f"""
SELECT seq, _id, pct, view_category,
       CASE WHEN pct < 10 THEN 'start_only' WHEN pct < 90 THEN 'half' ELSE 'full' END
         AS progress_category
FROM ({VALIDATED_VIEWS_SQL}) WHERE ok AND pct IS NOT NULL
"""


def classify_progress(log: DataFrame) -> DataFrame:
    """Views whose payload reports ``pct`` as a JSON number, with the category that
    share implies (< 10 start_only, < 90 half, else full) next to the one sent."""
    from cinetally.functions.categories import progress_category

    views = decode_views(log, with_pct=True).where(F.col("pct").isNotNull())
    return views.select("seq", "_id", "pct", "view_category",
                        progress_category(F.col("pct")).alias("progress_category"))


def rejected_reason_counts(rejected_views_df: DataFrame, rejected_likes_df: DataFrame
                           ) -> DataFrame:
    """``log, reason, records``: how many records of each log were quarantined for each
    failed check, for monitoring the producers."""
    def per_reason(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy("reason").agg(F.count(F.lit(1)).alias("records")).select(
            F.lit(name).alias("log"), "reason", "records")

    return per_reason(rejected_views_df, "view_log").unionByName(
        per_reason(rejected_likes_df, "like_log"))
