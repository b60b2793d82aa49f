"""Ingest of CSV landing files delivered as one row per physical line.

Each file's first line is its header and names the column order. Data lines
are parsed with the CSV rules of :mod:`vinsift.functions.csvline`; a line is
quarantined with the first failing reason among ``bad_quoting``,
``field_count`` and ``bad_year``, and every other non-blank data line becomes
one typed observation. A redelivered file repeats its lines exactly, so
``(file_name, line_no)`` identifies a line and copies load once.

``row_id`` is derived from ``(file_name, line_no)`` when the raw zone is read:
the file's position among the loaded files, shifted left 32 bits, plus the
line number. It is unique and increases with ``(file_name, line_no)``, and the
batch and the streaming ingest produce the same ids for the same lines.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vinsift.config import NULL_TOKENS
from vinsift.functions import csvline as C
from vinsift.operators.ordinal import with_ordinal
from vinsift.session import cut_lineage

COLUMNS: tuple[str, ...] = ("vin", "make", "model", "year", "body")
TYPED = ("file_name", "line_no", "vin", "make", "model", "year", "body")
YEAR_PATTERN = r"^[+-]?[0-9]+(\.0)?\z"


def distinct_lines(raw: DataFrame) -> DataFrame:
    """One row per ``(file_name, line_no)``; copies of a redelivered file collapse map-side."""
    return (raw.groupBy("file_name", "line_no")
            .agg(F.min("line").alias("line"), F.min("arrived_at").alias("arrived_at")))


def _text(lines: DataFrame) -> DataFrame:
    text = C.strip_line_end(F.col("line"))
    text = F.when(F.col("line_no") == 1, C.strip_bom(text)).otherwise(text)
    return lines.withColumn("_text", text)


def header_names(line: Column) -> Column:
    """Lower-cased column names of a header line."""
    return F.transform(C.fields(C.strip_bom(C.strip_line_end(line))), lambda n: F.lower(F.trim(n)))


def headers(lines: DataFrame) -> DataFrame:
    """``(file_name, _names)``: lower-cased header names of every file."""
    return lines.where(F.col("line_no") == 1).select("file_name", header_names(F.col("line")).alias("_names"))


def parse(lines: DataFrame, header: DataFrame) -> DataFrame:
    """Parse the data lines of files whose header is in ``header``."""
    return parse_named(lines.where(F.col("line_no") > 1).join(header, "file_name"))


def parse_named(lines: DataFrame, tokens: Sequence[str] = NULL_TOKENS, columns: Sequence[str] = COLUMNS) -> DataFrame:
    """Parse data lines that carry the column names of their file in ``_names``.

    Returns ``file_name, line_no, line`` plus the typed columns and ``reason``
    (null for a loadable line). Blank lines are dropped.
    """
    x = (_text(lines).where((F.col("line_no") > 1) & (F.col("_text") != ""))
         .withColumn("_quoted_ok", C.well_quoted(F.col("_text")))
         .withColumn("_fields", F.when(F.col("_quoted_ok"), C.fields(F.col("_text")))))
    values = {}
    for c in columns:
        pos = F.array_position(F.col("_names"), F.lit(c))
        raw = F.when(pos > 0, F.element_at(F.col("_fields"), pos.cast("int")))
        values[c] = C.null_if_token(raw, tokens)
    year_text = values["year"]
    year_digits = F.regexp_replace(year_text, r"\.0$", "")
    year_ok = year_text.isNull() | (year_text.rlike(YEAR_PATTERN)
                                    & year_digits.try_cast("int").isNotNull())
    reason = (F.when(~F.col("_quoted_ok"), F.lit("bad_quoting"))
              .when(F.size("_fields") != F.size("_names"), F.lit("field_count"))
              .when(~year_ok, F.lit("bad_year")))
    typed = dict(values)
    typed["year"] = year_digits.try_cast("int")
    out = x.withColumn("reason", reason)
    return out.select("file_name", "line_no", "line", "reason",
                      *[F.when(F.col("reason").isNull(), typed[c]).alias(c) for c in columns])


def parse_uploads(raw: DataFrame) -> DataFrame:
    """All data lines of a table of landing lines, parsed."""
    lines = distinct_lines(raw)
    return parse(lines, headers(lines))


def split_parsed(parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(typed, quarantine)`` frames of parsed lines."""
    typed = parsed.where(F.col("reason").isNull()).select(*TYPED)
    quarantine = parsed.where(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason")
    return typed, quarantine


def split_uploads(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(typed, quarantine)`` frames for a table of landing lines."""
    return split_parsed(parse_uploads(raw))


def with_row_ids(typed: DataFrame) -> DataFrame:
    """Attach ``row_id`` from the file's position among loaded files and the line number."""
    files = with_ordinal(typed.select("file_name").distinct(), ["file_name"], "_file_pos")
    return (typed.join(files, "file_name")
            .withColumn("row_id", F.shiftleft(F.col("_file_pos"), 32) + F.col("line_no"))
            .select("file_name", "line_no", "row_id", *COLUMNS))


def ingest(raw: DataFrame, raw_zone: str, quarantine_path: str) -> None:
    """Write typed rows to the raw zone and broken lines to the quarantine table."""
    typed, quarantine = split_parsed(cut_lineage(parse_uploads(raw)))
    typed.write.mode("overwrite").parquet(raw_zone)
    quarantine.write.mode("overwrite").parquet(quarantine_path)


def read_raw_zone(spark: SparkSession, raw_zone: str) -> DataFrame:
    """Typed observations of the raw zone with their ``row_id``."""
    return with_row_ids(spark.read.parquet(raw_zone).select(*TYPED))


def as_observations(typed_with_ids: DataFrame, source: str = "landing") -> DataFrame:
    """The raw zone in the shape of ``vin_observations`` (load time = now)."""
    return typed_with_ids.select("row_id", *COLUMNS, F.lit(source).alias("source"),
                                 F.current_timestamp().alias("loaded_at"))


# -- equivalent SQL (DuckDB) -------------------------------------------------------

_SQL_QUOTED = '"[^"]*(?:""[^"]*)*"'
_SQL_FIELD = f'(?:{_SQL_QUOTED}|(?:[^",][^,]*)?)'
_SQL_NULLS = ", ".join("'" + t.replace("'", "''") + "'" for t in NULL_TOKENS)


def _tok(x: str) -> str:
    return f"CASE WHEN {x} IN ({_SQL_NULLS}) THEN NULL ELSE {x} END"


PARSED_CTE_SQL = f"""
  l AS (SELECT file_name, line_no, min(line) AS line FROM raw_uploads GROUP BY file_name, line_no),
  t AS (SELECT *, CASE WHEN line_no = 1 AND starts_with(t0, chr(65279)) THEN substr(t0, 2) ELSE t0 END AS txt
        FROM (SELECT *, CASE WHEN suffix(line, chr(13)) THEN substr(line, 1, length(line) - 1)
                             ELSE line END AS t0 FROM l)),
  h AS (SELECT file_name, list_transform(
          list_transform(regexp_extract_all(',' || txt, ',({_SQL_FIELD})', 1),
            lambda f: CASE WHEN starts_with(f, '"') THEN replace(substr(f, 2, length(f) - 2), '""', '"') ELSE f END),
          lambda n: lower(trim(n))) AS names
        FROM t WHERE line_no = 1),
  d AS (SELECT t.file_name, t.line_no, t.line, h.names,
          regexp_full_match(t.txt, '{_SQL_FIELD}(?:,{_SQL_FIELD})*') AS ok,
          list_transform(regexp_extract_all(',' || t.txt, ',({_SQL_FIELD})', 1),
            lambda f: CASE WHEN starts_with(f, '"') THEN replace(substr(f, 2, length(f) - 2), '""', '"') ELSE f END) AS fs
        FROM t JOIN h USING (file_name) WHERE t.line_no > 1 AND t.txt <> ''),
  v AS (SELECT file_name, line_no, line, ok, len(fs) AS nf, len(names) AS nh,
          {_tok("fs[list_position(names, 'vin')]")} AS vin,
          {_tok("fs[list_position(names, 'make')]")} AS make,
          {_tok("fs[list_position(names, 'model')]")} AS model,
          {_tok("fs[list_position(names, 'year')]")} AS year_txt,
          {_tok("fs[list_position(names, 'body')]")} AS body
        FROM d),
  p AS (SELECT *, CASE WHEN NOT ok THEN 'bad_quoting' WHEN nf <> nh THEN 'field_count'
                       WHEN year_txt IS NOT NULL AND NOT (regexp_full_match(year_txt, '[+-]?[0-9]+(\\.0)?')
                            AND TRY_CAST(regexp_replace(year_txt, '\\.0$', '') AS INTEGER) IS NOT NULL)
                       THEN 'bad_year' END AS reason
        FROM v)"""

INGEST_UPLOADS_SQL = f"""
WITH {PARSED_CTE_SQL},
  ok AS (SELECT * FROM p WHERE reason IS NULL),
  f AS (SELECT file_name, row_number() OVER (ORDER BY file_name) AS pos FROM (SELECT DISTINCT file_name FROM ok))
SELECT ok.file_name, ok.line_no, (f.pos << 32) + ok.line_no AS row_id, vin, make, model,
       CAST(regexp_replace(year_txt, '\\.0$', '') AS INTEGER) AS year, body
FROM ok JOIN f USING (file_name)"""

UPLOAD_QUARANTINE_SQL = f"""
WITH {PARSED_CTE_SQL}
SELECT file_name, line_no, line, reason FROM p WHERE reason IS NOT NULL"""
