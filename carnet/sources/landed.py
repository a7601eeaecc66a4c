"""Landed list files held as a line table ``(folder, file_name, line_no, line BINARY)``.

Everything a file-level tool would do to one file at a time is expressed here as a
per-file aggregate joined back to the lines:

* encoding: UTF-8 when every line of the file is valid UTF-8, else Latin-1;
* delimiter: the more frequent of ``,`` and ``;`` over the file (``,`` on a tie);
* expected separator count: the most common count per non-empty line (larger on a tie);
* header skip: lines among the first four of a file without ``@``.

Per-file tables have one row per file. They are materialised once with a reliable
checkpoint and broadcast only when their row count is under a bound; otherwise the join
is left to a shuffle (with AQE splitting the big partner file's partition). No file is
ever gathered into one task: of each file, a task passes on its first four lines at most.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType

from carnet.functions.text import unescape_html
from carnet.operators.joins import BROADCAST_MAX_ROWS, bounded_broadcast
from carnet.session import run_folder, written
from carnet.sources.manifest import parse_file_names

FILE_KEYS = ["folder", "file_name"]
HEADER_WINDOW = 4
# Columns a contact list may declare, in the order of the all-string contact table.
CONTACT_COLUMNS = [
    "mail", "prenom", "nom", "civilite", "birth", "cp", "ville", "ip", "provenance",
    "date", "port", "tel", "tel1", "tel2", "score",
]
# A byte order mark, and one whose bytes were read as Latin-1.
BYTE_ORDER_MARKS = ("\ufeff", "ï»¿")


def session_timestamps(df: DataFrame) -> DataFrame:
    """Stored zone-less timestamps read as ordinary timestamps in the session time zone."""
    if not any(isinstance(f.dataType, TimestampNTZType) for f in df.schema.fields):
        return df
    return df.select(
        *[F.col(f.name).cast("timestamp") if isinstance(f.dataType, TimestampNTZType) else F.col(f.name) for f in df.schema.fields]
    )


def _latin1(line: Column) -> Column:
    return F.decode(line, "ISO-8859-1")


def file_facts(lines: DataFrame) -> DataFrame:
    """Per file: ``utf8``, ``lines``, separator totals, ``delimiter`` and first line number."""
    # Both separators are single bytes in either encoding, so they are counted on the bytes as landed.
    text = F.col("line").cast("string")

    def separators(c: str) -> Column:
        return F.octet_length(text) - F.octet_length(F.replace(text, F.lit(c), F.lit("")))

    return (
        lines.groupBy(*FILE_KEYS)
        .agg(
            F.bool_and(F.is_valid_utf8(text)).alias("utf8"),
            F.count(F.lit(1)).alias("lines"),
            F.sum(separators(",")).alias("n_comma"),
            F.sum(separators(";")).alias("n_semi"),
            F.min("line_no").alias("first_line"),
        )
        .withColumn("delimiter", F.when(F.col("n_semi") > F.col("n_comma"), F.lit(";")).otherwise(F.lit(",")))
    )


def decoded_text(line: Column, utf8: Column) -> Column:
    """Line bytes as text: UTF-8 for valid files, Latin-1 otherwise; a leading BOM dropped."""
    text = F.when(utf8, line.cast("string")).otherwise(_latin1(line))
    out = F.when(F.lit(False), text)
    for mark in BYTE_ORDER_MARKS:
        out = out.when(F.startswith(text, F.lit(mark)), F.substring(text, len(mark) + 1, 1 << 30))
    return out.otherwise(text)


def with_file_facts(lines: DataFrame, facts: DataFrame | None = None) -> DataFrame:
    """Lines joined to their file's facts, with ``text`` and ``encoding`` added."""
    if facts is None:
        facts, _ = checked_file_facts(lines)
    joined = lines.join(facts, FILE_KEYS)
    return joined.withColumn("text", decoded_text(F.col("line"), F.col("utf8"))).withColumn(
        "encoding", F.when(F.col("utf8"), F.lit("utf-8")).otherwise(F.lit("latin-1"))
    )


def decode_lines(lines: DataFrame) -> DataFrame:
    """One UTF-8 text row per landed line, with the file's encoding."""
    return with_file_facts(lines).select(*FILE_KEYS, "line_no", "text", "encoding")


def separator_count(text: Column, delimiter: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, delimiter, F.lit("")))


def expected_separators(decoded: DataFrame) -> DataFrame:
    """Per file, the most common separator count over non-empty lines (larger on a tie)."""
    counts = (
        decoded.where(F.col("text") != "")
        .groupBy(*FILE_KEYS, separator_count(F.col("text"), F.col("delimiter")).alias("seps"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return counts.groupBy(*FILE_KEYS).agg(
        F.max_by("seps", F.struct("n", "seps")).cast("int").alias("expected_seps")
    )


def profile_files(lines: DataFrame) -> DataFrame:
    """Per file: encoding, line count, delimiter, expected separators, width and bad lines."""
    facts, small = checked_file_facts(lines)
    decoded = with_file_facts(lines, facts)
    expected = expected_separators(decoded)
    bad = (
        decoded.join(small(expected), FILE_KEYS)
        .where((F.col("text") != "") & (separator_count(F.col("text"), F.col("delimiter")) != F.col("expected_seps")))
        .groupBy(*FILE_KEYS)
        .agg(F.count(F.lit(1)).alias("bad_lines"))
    )
    return (
        facts.join(expected, FILE_KEYS, "left")
        .join(bad, FILE_KEYS, "left")
        .select(
            *FILE_KEYS,
            "utf8",
            "lines",
            "delimiter",
            "expected_seps",
            (F.col("expected_seps") + 1).alias("width"),
            F.coalesce("bad_lines", F.lit(0)).cast("bigint").alias("bad_lines"),
        )
    )


def _join(arr: Column, delimiter: Column) -> Column:
    """Join with the file's delimiter (always ``,`` or ``;``)."""
    return F.when(delimiter == ";", F.array_join(arr, ";")).otherwise(F.array_join(arr, ","))


def _split_on(text: Column, delimiter: Column) -> Column:
    """Split on the file's delimiter (always ``,`` or ``;``); a fixed pattern is not compiled anew for each line."""
    return F.when(delimiter == ";", F.split(text, ";", -1)).otherwise(F.split(text, ",", -1))


def _repaired(fixed: Column, n: Column, parts: Column, delimiter: Column, expected: Column) -> Column:
    """``fixed`` (entities undone, ``n`` separators, split into ``parts``) brought to ``expected``."""
    glued = _join(
        F.concat(F.slice(parts, 1, expected), F.array(F.array_join(F.slice(parts, expected + 1, 1 << 30), ""))),
        delimiter,
    )
    missing = expected - n
    padded = F.when(
        n > 0,
        F.concat(
            _join(F.slice(parts, 1, n), delimiter),
            F.repeat(delimiter, missing),
            delimiter,
            F.element_at(parts, -1),
        ),
    ).otherwise(F.concat(fixed, F.repeat(delimiter, missing)))
    return F.when(n == expected, fixed).when(n > expected, glued).otherwise(padded)


def repair_line(text: Column, delimiter: Column, expected: Column) -> Column:
    """Bring a line to ``expected`` separators.

    Entities are undone first. Surplus separators are deleted from the right, gluing the
    last fields; missing ones are inserted just before the last separator, or appended at
    the end when there is none.
    """
    fixed = unescape_html(text)
    return _repaired(fixed, separator_count(fixed, delimiter), _split_on(fixed, delimiter), delimiter, expected)


def repair_ragged_lines(lines: DataFrame) -> DataFrame:
    """Every non-empty line brought to its file's expected separator count.

    The entity-free text, its separator count and its fields are projected once and then
    referenced, so the per-line stage stays small enough for whole-stage code generation.
    """
    facts, small = checked_file_facts(lines)
    decoded = with_file_facts(lines, facts).where(F.col("text") != "")
    expected = small(expected_separators(decoded))
    d = decoded.join(expected, FILE_KEYS)
    ok = separator_count(F.col("text"), F.col("delimiter")) == F.col("expected_seps")
    d = d.withColumn("_ok", ok).withColumn("_fixed", F.when(~F.col("_ok"), unescape_html(F.col("text"))))
    d = d.withColumn("_n", separator_count(F.col("_fixed"), F.col("delimiter"))).withColumn(
        "_parts", _split_on(F.col("_fixed"), F.col("delimiter"))
    )
    repaired = _repaired(F.col("_fixed"), F.col("_n"), F.col("_parts"), F.col("delimiter"), F.col("expected_seps"))
    d = d.withColumn("_out", F.when(F.col("_ok"), F.col("text")).otherwise(repaired))
    return d.select(*FILE_KEYS, "line_no", F.col("_out").alias("text"), (F.col("_out") != F.col("text")).alias("changed"))


def header_cutoff(lines: DataFrame, k: int = HEADER_WINDOW) -> DataFrame:
    """Per file, the line number of its k-th line (its last line when shorter).

    Reads line numbers alone. Spark applies the bound on the rank before the shuffle, so each task passes on
    ``k`` lines of a file however long the file is.
    """
    in_file = Window.partitionBy(*FILE_KEYS).orderBy("line_no")
    first = lines.select(*FILE_KEYS, "line_no").withColumn("nth", F.dense_rank().over(in_file)).where(F.col("nth") <= k)
    return first.groupBy(*FILE_KEYS).agg(F.max("line_no").alias("cutoff"))


def checked_file_facts(lines: DataFrame):
    """Materialised per-file facts and a hint function for per-file tables of that size.

    The facts are checkpointed and counted once; every table with one row per file is
    then broadcast only when that count is within the broadcast bound.
    """
    facts = file_facts(lines).checkpoint(eager=True)
    bound = int(facts.sparkSession.conf.get("spark.carnet.broadcast.maxRows", str(BROADCAST_MAX_ROWS)))
    fits = facts.count() <= bound

    def small(df: DataFrame) -> DataFrame:
        return F.broadcast(df) if fits else df

    return small(facts), small


def folder_lines(lines: DataFrame, folder: str) -> DataFrame:
    """Lines of one landed folder (the filter reaches the Parquet scan)."""
    return lines.where(F.col("folder") == folder)


def folder_text(lines: DataFrame, folder: str) -> DataFrame:
    """Decoded lines of one folder, with file facts."""
    return with_file_facts(folder_lines(lines, folder))


# Stands for a delimiter outside quotes; a code point that no text may contain.
FIELD_MARK = "\ufdd0"
# A quoted run up to its closing quote, and one whose last doubled quote has to serve as the closing one.
# Both take time in proportion to the field and no stack space.
CLOSED_RUN = r'^"((?:[^"]++|"")*+)"(.*)$'
OPEN_RUN = r'^"([\s\S]*)"("[^"]*)$'


def _unquoted(field: Column) -> Column:
    """A field without the quotes of the run that opens it."""

    def without(run: str) -> Column:
        inside = F.replace(F.regexp_extract(field, run, 1), F.lit('""'), F.lit('"'))
        return F.concat(inside, F.regexp_extract(field, run, 2))

    return F.when(field.rlike(CLOSED_RUN), without(CLOSED_RUN)).when(field.rlike(OPEN_RUN), without(OPEN_RUN)).otherwise(field)


def landed_fields(text: Column, delimiter: Column) -> Column:
    """Positional fields of a delimited line, ``"`` quoting honoured.

    Lines without a quote split on the delimiter directly; lines with quotes split only on
    delimiters outside quoted runs. A field opening with a quoted run loses that run's quotes
    (``""`` inside stands for one ``"``); text after the closing quote is kept.
    """
    # Between quotes, every second piece lies outside them, counted from the end of the line.
    pieces = F.split(text, '"', -1)
    marked = F.transform(
        pieces,
        lambda piece, i: F.when((F.size(pieces) - i) % 2 == 1, F.replace(piece, delimiter, F.lit(FIELD_MARK))).otherwise(piece),
    )
    quoted = F.transform(F.split(F.array_join(marked, '"'), FIELD_MARK, -1), _unquoted)
    return F.when(F.instr(text, '"') > 0, quoted).otherwise(_split_on(text, delimiter))


def split_fields(text: Column, delimiter: Column) -> Column:
    """``landed_fields`` with null for empty fields."""
    return F.transform(landed_fields(text, delimiter), lambda v: F.when(v != "", v))


def declared_field(fields: Column, position: Column) -> Column:
    """Field at a 1-based declared position (0 when the column is not declared); an empty field is null."""
    return F.when(position > 0, F.nullif(F.try_element_at(fields, position.cast("int")), F.lit("")))


def contact_rows(lines: DataFrame, folder: str = "import") -> DataFrame:
    """Data rows of the contact lists of ``folder`` with every declared column bound by position.

    Among the first four lines of a file those without ``@`` are headers and skipped, and
    empty lines are skipped. Besides the contact columns the rows keep ``folder``,
    ``file_name``, ``line_no``, ``text``, ``delimiter`` and the file's manifest fields.
    """
    src = folder_lines(lines, folder)
    facts = file_facts(src).join(header_cutoff(src), FILE_KEYS).checkpoint(eager=True)
    manifest = parse_file_names(facts).withColumnRenamed("provenance", "provenance_on")
    positions = {c: F.array_position("columns", c).cast("int").alias(f"_pos_{c}") for c in CONTACT_COLUMNS}
    # Read back from a file: Spark would otherwise carry the filter on a file's name over to the lines, and parse
    # the name again for each of them.
    manifest = written(manifest.select("*", *positions.values()), f"{run_folder(lines.sparkSession, 'manifest')}/files")
    manifest = bounded_broadcast(manifest)
    rows = src.join(manifest, FILE_KEYS)
    rows = rows.withColumn("text", decoded_text(F.col("line"), F.col("utf8")))
    header = (F.col("line_no") <= F.col("cutoff")) & (F.instr(F.col("text"), "@") == 0)
    rows = rows.where((F.col("text") != "") & ~header)
    rows = rows.withColumn("_fields", landed_fields(F.col("text"), F.col("delimiter")))
    return rows.select(
        *FILE_KEYS,
        "line_no",
        "text",
        "delimiter",
        "code",
        "name",
        "file_date",
        "columns",
        "status_names",
        "status_codes",
        "status_dates",
        "flags",
        "provenance_on",
        *[declared_field(F.col("_fields"), F.col(f"_pos_{c}")).alias(c) for c in CONTACT_COLUMNS],
    )


def read_contact_files(lines: DataFrame) -> DataFrame:
    """All landed import lists as one all-string table with positional, declared column names."""
    return contact_rows(lines).select("file_name", "line_no", *CONTACT_COLUMNS)


def declares(column: str) -> Column:
    """True on rows whose file declares ``column``."""
    return F.array_contains(F.col("columns"), column)
