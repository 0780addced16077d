"""CSV export files, parsed line by line against each file's own header.

Exports arrive as headed CSV files whose column order differs between files,
with dirty lines in between. Spark's CSV reader maps fields to columns by
position, so it cannot follow a per-file header; instead each file is kept as
rows of ``(file_name, line_no, line)`` and parsed with built-in SQL functions:

* line 1 of a file is its header, a comma-separated list of trimmed names;
* one trailing carriage return is dropped from every line;
* blank or white-space lines and copies of the header are skipped;
* a line is split on commas outside double quotes, each field is trimmed and
  loses one surrounding pair of double quotes;
* a good line has as many fields as the header, a whole-number ``id``, an
  empty or whole-number ``Class``, and features that are empty, ``NaN`` or a
  plain decimal (optional ``-``, ASCII digits, at most one ``.``);
* every other line is quarantined with the reason ``field_count`` or
  ``bad_value``, so that no line is lost silently.

Each line is classified once (:func:`classify_lines`); parsed rows, the
quarantine and the per-file summary are projections of that one pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fraudlens.schema import FEATURES, ID, LABEL

#: Headers are about 300 bytes each, so this many take some 6 MB.
HEADERS_SENT = 20_000

# Classes a line can fall in.
HEADER = "header"
BLANK = "blank"
HEADER_COPY = "header_copy"
ROW = "row"
FIELD_COUNT = "field_count"
BAD_VALUE = "bad_value"

_BLANK = r"(?U)\A\s*\z"
_WHOLE = r"^-?[0-9]+\z"
_DECIMAL = r"^-?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"

# Split on every comma, then glue pieces back while a double quote is open:
# a comma is inside quotes exactly when an odd number of quotes precede it.
_QUOTE_AWARE_SPLIT = """
CASE WHEN instr(body, '"') = 0 THEN split(body, ',', -1)
ELSE aggregate(
  split(body, ',', -1),
  named_struct('f', cast(array() AS array<string>), 'open', false),
  (acc, p) -> named_struct(
    'f', CASE WHEN acc.open
              THEN concat(slice(acc.f, 1, size(acc.f) - 1),
                          array(concat(element_at(acc.f, -1), ',', p)))
              ELSE concat(acc.f, array(p)) END,
    'open', acc.open != ((length(p) - length(replace(p, '"', ''))) % 2 = 1)),
  acc -> acc.f)
END
"""

_TRIM = r"transform({arr}, x -> regexp_replace(x, '^\\s+|\\s+$', ''))"
_UNQUOTE = (
    "transform({arr}, x -> CASE WHEN length(x) >= 2 AND startswith(x, '\"') AND endswith(x, '\"') "
    "THEN substring(x, 2, length(x) - 2) ELSE x END)"
)


def _names_sql(names) -> str:
    return "array(" + ", ".join(f"'{n}'" for n in names) + ")"


def classify_lines(lines: DataFrame) -> DataFrame:
    """Classify every export line and parse the good ones.

    Input columns: ``file_name``, ``line_no``, ``line``. Output: the input
    columns plus ``kind`` (header, blank, header_copy, row, field_count,
    bad_value), ``header_cols`` and the typed columns ``id``, ``V1``..``V28``,
    ``Amount``, ``Class``, which hold the parsed values where ``kind`` is
    ``row``.

    The headers (one row per file) are joined back by file name. They are
    counted first and broadcast up to ``HEADERS_SENT``; beyond that both sides
    are shuffled by file. The fields of a line are picked by header name with
    one ``transform`` and the features checked with one ``forall``, so the
    generated code stays small however many columns a file has.
    """
    body = F.regexp_replace(F.col("line"), "\r$", "")
    staged = lines.select("file_name", "line_no", "line", body.alias("body"))
    staged = staged.withColumn("_trimmed", F.expr(_TRIM.format(arr=_QUOTE_AWARE_SPLIT)))
    # Unquoting before the join keeps it a column of its own: the join stops
    # Spark from inlining it into every later use.
    staged = staged.withColumn("_fields", F.expr(_UNQUOTE.format(arr="_trimmed")))

    # Per file, once: the header and the 0-based field position of each of
    # id, V1..V28, Amount, Class (-1 when the header lacks the name).
    names = [ID, *FEATURES, LABEL]
    headers = staged.filter(F.col("line_no") == 1).select(
        "file_name", F.expr(_TRIM.format(arr="split(body, ',', -1)")).alias("_header")
    )
    headers = headers.withColumn(
        "_pos", F.expr(f"transform({_names_sql(names)}, n -> array_position(_header, n) - 1)")
    )
    # The lines stay where they are while the headers are few enough to send.
    if not lines.isStreaming and headers.count() <= HEADERS_SENT:
        headers = F.broadcast(headers)
    joined = staged.join(headers, on="file_name", how="left")
    joined = joined.withColumn("_vals", F.expr("transform(_pos, p -> get(_fields, CAST(p AS INT)))"))
    vals = F.col("_vals")
    raw_id = vals.getItem(0)
    raw_class = vals.getItem(len(names) - 1)
    raw_features = F.slice(vals, 2, len(FEATURES))

    id_ok = raw_id.rlike(_WHOLE) & raw_id.try_cast("bigint").isNotNull()
    class_ok = (
        raw_class.isNull()
        | (raw_class == "")
        | (raw_class.rlike(_WHOLE) & raw_class.try_cast("int").isNotNull())
    )
    features_ok = F.forall(
        raw_features,
        lambda x: x.isNull() | (x == "") | (x == "NaN") | x.rlike(_DECIMAL),
    )
    h = F.col("_header")
    f = F.col("_fields")
    kind = (
        F.when(F.col("line_no") == 1, F.lit(HEADER))
        .when(F.col("body").rlike(_BLANK), F.lit(BLANK))
        .when(F.col("_trimmed") == h, F.lit(HEADER_COPY))
        .when(h.isNull() | (F.size(f) != F.size(h)), F.lit(FIELD_COUNT))
        .when(~(id_ok & class_ok & features_ok), F.lit(BAD_VALUE))
        .otherwise(F.lit(ROW))
    )
    numbers = F.transform(
        raw_features,
        lambda x: F.when(x == "NaN", F.lit(float("nan"))).when(x != "", x.try_cast("double")),
    )
    classified = joined.select(
        "file_name",
        "line_no",
        "line",
        kind.alias("kind"),
        F.size(h).cast("int").alias("header_cols"),
        raw_id.alias("_id"),
        raw_class.alias("_class"),
        numbers.alias("_numbers"),
    )
    # Typed values are read for every line; they are meaningful where kind is
    # 'row', which is the only place parsed_rows takes them from. Keeping them
    # free of ``kind`` lets Spark evaluate the classification once per line.
    typed = [F.col("_id").try_cast("bigint").alias(ID)]
    typed += [F.col("_numbers").getItem(i).alias(c) for i, c in enumerate(FEATURES)]
    typed += [F.when(F.col("_class") != "", F.col("_class").try_cast("int")).alias(LABEL)]
    return classified.select("file_name", "line_no", "line", "kind", "header_cols", *typed)


def parsed_rows(classified: DataFrame) -> DataFrame:
    """The typed transaction rows of the good lines."""
    return classified.filter(F.col("kind") == ROW).select("file_name", "line_no", ID, *FEATURES, LABEL)


def quarantine(classified: DataFrame) -> DataFrame:
    """Rejected lines with the text as stored and the reason."""
    return classified.filter(F.col("kind").isin(FIELD_COUNT, BAD_VALUE)).select(
        "file_name", "line_no", "line", F.col("kind").alias("reason")
    )


def file_summary(classified: DataFrame) -> DataFrame:
    """Per file: lines, parsed rows, rejected lines, skipped lines, header width."""
    k = F.col("kind")
    return (
        classified.groupBy("file_name")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_if(k == ROW).alias("parsed"),
            F.count_if(k.isin(FIELD_COUNT, BAD_VALUE)).alias("rejected"),
            F.max("header_cols").alias("header_cols"),
        )
        .select(
            "file_name",
            "lines",
            "parsed",
            "rejected",
            (F.col("lines") - F.col("parsed") - F.col("rejected")).alias("skipped"),
            F.col("header_cols").cast("int"),
        )
    )


def parse_csv_lines(lines: DataFrame) -> DataFrame:
    """Typed rows of the good lines of CSV export files; see the module notes."""
    return parsed_rows(classify_lines(lines))


def number_lines(raw: DataFrame) -> DataFrame:
    """Number the lines of ``(file_name, _block, line)`` rows read from text files.

    ``_block`` is the start offset of the file split a line was read from. A
    large file is split across tasks, so line numbers are assigned without
    pulling a file into one task: each split numbers its own lines in read
    order, the per-split counts (one small row per split) are accumulated in
    file-offset order, and each line adds its split's offset. Output:
    ``(file_name, line_no, line)`` with 1-based numbers.
    """
    ordered = raw.select("file_name", "_block", F.monotonically_increasing_id().alias("_seq"), "line")
    in_split = Window.partitionBy("file_name", "_block").orderBy("_seq")
    numbered = ordered.withColumn("_pos", F.row_number().over(in_split))
    counts = numbered.groupBy("file_name", "_block").agg(F.max("_pos").alias("_n"))
    before = Window.partitionBy("file_name").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("file_name", "_block", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    return numbered.join(offsets, on=["file_name", "_block"]).select(
        "file_name", (F.col("_off") + F.col("_pos")).cast("bigint").alias("line_no"), "line"
    )


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as ``(file_name, line_no, line)`` with 1-based line numbers.

    Lines end at a line feed only, so a carriage return stays part of its
    line as stored. Files are split across tasks; see :func:`number_lines`.
    """
    raw = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.col("value").alias("line"),
    )
    return number_lines(raw)
