"""Read received check-exchange files.

A file is comma-separated text, one record per line, the first field the
record type: 01 file header, 10 cash-letter header, 20 bundle header, 25
check detail, 50 / 52 front / back image view, 70 bundle control, 90
cash-letter control, 99 file control.  Nesting is implied by record order,
so each file is read whole (one value per file) and its lines are numbered
before they are split into records.

Running state (current cash letter, bundle, item) comes from window
functions over each file's records ordered by line number; per-file and
per-unit results come from aggregations whose partial step runs where the
file was parsed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from concord.functions.codecs import DIGITS, digits_to_long, strict_unbase64
from concord.operators.joins import lookup
from concord.session import output_folder
from concord.sources.tables import read_table
from concord.sources.versions import new_version

# Number of fields after the record type for each defined record type.
FIELD_COUNTS = {"01": 7, "10": 6, "20": 6, "25": 10, "50": 7, "52": 7, "70": 9, "90": 11, "99": 32}


# Two items are the same check when these fields of their records agree.
SAME_CHECK = ["routing", "digit", "on_us"]


def exchange_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Received files as a table: ``file_name, received_at, sender_routing, content``."""
    return read_table(spark, tables_dir, "exchange_files")


def read_exchange_folder(spark: SparkSession, path: str) -> DataFrame:
    """Received files from a folder of raw text files, one row per file
    (``file_name, content``).  ``wholetext`` keeps each file in one value so
    its line order is known."""
    raw = spark.read.text(path, wholetext=True)
    return raw.select(F.col("_metadata.file_name").alias("file_name"),
                      F.col("value").alias("content"))


def expected_fields(record_type: Column) -> Column:
    expr = None
    for rt, n in FIELD_COUNTS.items():
        expr = F.when(record_type == rt, F.lit(n)) if expr is None else expr.when(record_type == rt, F.lit(n))
    return expr


def parse_records(files: DataFrame) -> DataFrame:
    """One typed record per non-blank line of each file.

    Lines split at LF with one trailing CR stripped (LF and CRLF files read
    alike); ``line_no`` counts every line, blank ones included.  A record is
    valid when its type is defined and it has that type's field count;
    otherwise ``error`` says why.  Columns: ``file_name, line_no,
    record_type, fields, valid, error``.
    """
    lines = files.select("file_name", F.posexplode(F.split(F.col("content"), "\n")).alias("pos", "raw"))
    text = F.regexp_replace(F.col("raw"), "\r\\z", "")
    parts = lines.select("file_name", (F.col("pos") + 1).cast("int").alias("line_no"),
                         F.split(text, ",", -1).alias("parts"), text.alias("text"))
    parts = parts.filter(F.col("text") != "")
    rtype = F.col("parts")[0]
    fields = F.slice(F.col("parts"), 2, F.size(F.col("parts")) - 1)
    want = expected_fields(rtype)
    have = F.size(F.col("parts")) - 1
    valid = F.coalesce(want == have, F.lit(False))
    error = (F.when(want.isNull(), F.concat(F.lit("undefined record type '"), rtype, F.lit("'")))
              .when(want != have, F.format_string("record type %s needs %d fields, found %d",
                                                  rtype, want, have)))
    return parts.select("file_name", "line_no", rtype.alias("record_type"), fields.alias("fields"),
                        valid.alias("valid"), error.alias("error"))


def cash_letter_read(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every non-blank line of every received file as a typed record."""
    return parse_records(exchange_files(spark, tables_dir).select("file_name", "content"))


def field(n: int) -> Column:
    """Field ``n`` after the record type (1-based); NULL when absent."""
    return F.get(F.col("fields"), n - 1)


def as_amount(cents: Column) -> Column:
    """Whole cents as an amount; NULL when it has too many digits."""
    return (cents.cast("decimal(20,0)") / F.lit(100)).try_cast("decimal(12,2)")


def last_field() -> Column:
    return F.get(F.col("fields"), F.size(F.col("fields")) - 1)


def is_type(*types: str) -> Column:
    return F.col("record_type").isin(*types)


def with_positions(records: DataFrame) -> DataFrame:
    """Valid records with their running position in the file.

    ``letter_no``: valid 10 records so far; ``bundle_no``: valid 20 records
    since the latest 10; ``bundle_id``: last field of that 20; ``item_scope``
    increments at every record that ends an item's image list (25, 20, 10,
    70, 90, 99).  ``last_bundle_opener`` names the latest 20, 10 or 99 up
    to the record and ``last_letter_opener`` the latest 10 or 99: a control
    record closes a bundle or letter only when its opener is the latest.
    """
    valid = records.filter("valid")
    w = (Window.partitionBy("file_name").orderBy("line_no")
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))

    def running(cond: Column) -> Column:
        return F.sum(F.when(cond, 1).otherwise(0)).over(w)

    step1 = valid.select(
        "*",
        running(is_type("10")).alias("letter_no"),
        running(is_type("20")).alias("_c20"),
        running(is_type("25", "20", "10", "70", "90", "99")).alias("item_scope"),
        F.last(F.when(is_type("20", "10", "99"), F.col("record_type")), ignorenulls=True)
         .over(w).alias("last_bundle_opener"),
        F.last(F.when(is_type("10", "99"), F.col("record_type")), ignorenulls=True)
         .over(w).alias("last_letter_opener"),
        F.last(F.when(is_type("20"), last_field()), ignorenulls=True).over(w).alias("_last20"))
    c20_at_10 = F.last(F.when(is_type("10"), F.col("_c20")), ignorenulls=True).over(w)
    step2 = step1.withColumn("bundle_no", (F.col("_c20") - F.coalesce(c20_at_10, F.lit(0))).cast("int"))
    return (step2.withColumn("letter_no", F.col("letter_no").cast("int"))
                 .withColumn("bundle_id", F.when(F.col("bundle_no") > 0, F.col("_last20")))
                 .drop("_c20", "_last20"))


def items_from_records(records: DataFrame) -> DataFrame:
    """One row per check detail (25) with its letter, bundle, fields and the
    first front (50) and back (52) image before the next item or control."""
    pos = with_positions(records)

    def first_of(rt: str) -> Column:
        return F.min(F.when(is_type(rt), F.struct(F.col("line_no"), last_field().alias("data"))))

    detail = F.struct("line_no", "letter_no", "bundle_no", "bundle_id", "fields")
    grouped = (pos.groupBy("file_name", "item_scope")
                  .agg(F.max(F.when(is_type("25"), detail)).alias("d"),
                       first_of("50").alias("front"), first_of("52").alias("back")))
    d = grouped.filter(F.col("d").isNotNull())
    amount = as_amount(digits_to_long(F.get(F.col("d.fields"), 5)))
    seq_text = F.get(F.col("d.fields"), 6)
    return d.select(
        "file_name", F.col("d.line_no").alias("line_no"), F.col("d.letter_no").alias("letter_no"),
        F.col("d.bundle_no").alias("bundle_no"), F.col("d.bundle_id").alias("bundle_id"),
        F.get(F.col("d.fields"), 2).alias("payor_routing"),
        F.get(F.col("d.fields"), 3).alias("check_digit"),
        F.get(F.col("d.fields"), 4).alias("on_us"),
        amount.alias("amount"),
        F.when(seq_text.rlike(DIGITS), seq_text.try_cast("int")).alias("sequence"),
        strict_unbase64(F.col("front.data")).alias("front_image"),
        strict_unbase64(F.col("back.data")).alias("back_image"))


def cash_letter_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per check in the received files, images decoded."""
    files = exchange_files(spark, tables_dir).select("file_name", "content")
    return items_from_records(parse_records(files))


def unit_totals(records: DataFrame, files: DataFrame) -> DataFrame:
    """Declared against actual item counts and cents per file, cash letter
    and bundle.

    Every record adds what it knows to the units it belongs to (an item to
    its bundle, letter and file; a control record to the unit it closes; a
    header creates its unit); one aggregation per unit then compares.
    Every file gets a file unit, also one with no valid record.
    """
    pos = with_positions(records)
    cents = digits_to_long(field(6))

    def unit(level, letter, bundle, is_unit, items, item_cents, declared):
        return F.struct(F.lit(level).alias("level"), letter.cast("int").alias("letter_no"),
                        bundle.cast("int").alias("bundle_no"), F.lit(is_unit).alias("is_unit"),
                        F.lit(items).cast("long").alias("items"),
                        item_cents.cast("long").alias("cents"), declared.alias("declared"))

    no_int = F.lit(None).cast("int")
    no_long = F.lit(None).cast("long")
    no_decl = F.lit(None).cast("struct<line_no:int,items:bigint,cents:bigint>")

    def decl(items_field: int, cents_field: int) -> Column:
        return F.struct(F.col("line_no"), digits_to_long(field(items_field)).alias("items"),
                        digits_to_long(field(cents_field)).alias("cents"))

    letter, bundle = F.col("letter_no"), F.col("bundle_no")
    contributions = F.array_compact(F.array(
        F.when(is_type("25"), unit("file", no_int, no_int, 0, 1, cents, no_decl)),
        F.when(is_type("25") & (letter > 0), unit("cash_letter", letter, no_int, 0, 1, cents, no_decl)),
        F.when(is_type("25") & (bundle > 0), unit("bundle", letter, bundle, 0, 1, cents, no_decl)),
        F.when(is_type("10"), unit("cash_letter", letter, no_int, 1, 0, no_long, no_decl)),
        F.when(is_type("20"), unit("bundle", letter, bundle, 1, 0, no_long, no_decl)),
        F.when(is_type("70") & (F.col("last_bundle_opener") == "20"),
               unit("bundle", letter, bundle, 0, 0, no_long, decl(1, 3))),
        F.when(is_type("90") & (F.col("last_letter_opener") == "10"),
               unit("cash_letter", letter, no_int, 0, 0, no_long, decl(2, 3))),
        F.when(is_type("99"), unit("file", no_int, no_int, 1, 0, no_long, decl(3, 4)))))
    # Every file has a file unit, also one without a valid record.
    whole_file = files.select("file_name", F.inline(F.array(unit("file", no_int, no_int, 1, 0, no_long, no_decl))))
    flat = pos.select("file_name", F.inline(contributions)).unionByName(whole_file)
    units = (flat.groupBy("file_name", "level", "letter_no", "bundle_no")
                 .agg(F.max("is_unit").alias("is_unit"), F.sum("items").alias("actual_items"),
                      F.sum("cents").alias("actual_cents"), F.min("declared").alias("declared"))
                 .filter(F.col("is_unit") == 1))
    declared_items = F.col("declared.items")
    declared_cents = F.col("declared.cents")
    actual_cents = F.coalesce(F.col("actual_cents"), F.lit(0)).cast("long")
    ok = (F.coalesce(declared_items == F.col("actual_items"), F.lit(False))
          & F.coalesce(declared_cents == actual_cents, F.lit(False)))
    return units.select(
        "file_name", "level", "letter_no", "bundle_no",
        declared_items.alias("declared_items"), F.col("actual_items").cast("long").alias("actual_items"),
        declared_cents.alias("declared_cents"), actual_cents.alias("actual_cents"),
        F.when(ok, F.lit("PASSED")).otherwise(F.lit("FAILED")).alias("status"))


def control_totals_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Declared control totals of received files against their items."""
    files = exchange_files(spark, tables_dir).select("file_name", "content")
    return unit_totals(parse_records(files), files)


def received_file_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per received file: header date, resend flag, counts, total, malformed lines."""
    files = exchange_files(spark, tables_dir)
    records = parse_records(files.select("file_name", "content"))
    ok = F.col("valid")
    header = F.min(F.when(ok & is_type("01"), F.struct(F.col("line_no"), F.col("fields"))))
    per_file = records.groupBy("file_name").agg(
        header.alias("h"),
        F.count_if(ok & is_type("10")).alias("letters"),
        F.count_if(ok & is_type("20")).alias("bundles"),
        F.count_if(ok & is_type("25")).alias("items"),
        F.sum(F.when(ok & is_type("25"), digits_to_long(field(6)))).alias("total_cents"),
        F.count_if(~ok).alias("invalid_lines"),
        F.count_if(ok & is_type("99")).alias("controls"))
    joined = files.select("file_name", "sender_routing").join(per_file, "file_name", "left")
    hdr = F.col("h.fields")
    return joined.select(
        "file_name", "sender_routing",
        F.try_to_date(F.get(hdr, 4), "yyyyMMdd").alias("header_date"),
        F.when(F.col("h").isNotNull(), F.get(hdr, 6) == "Y").alias("resend"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
          for c in ("letters", "bundles", "items", "total_cents", "invalid_lines")],
        F.coalesce(F.col("controls") > 0, F.lit(False)).alias("has_file_control"))


def image_length_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Image view records whose declared byte length is not that of their data."""
    records = cash_letter_read(spark, tables_dir).filter(F.col("valid") & is_type("50", "52"))
    declared = digits_to_long(field(6))
    actual = F.octet_length(strict_unbase64(field(7))).cast("long")
    checked = records.select("file_name", "line_no", "record_type", declared.alias("declared_length"),
                             actual.alias("actual_length"))
    return checked.filter(F.col("declared_length").isNull() | F.col("actual_length").isNull()
                          | (F.col("declared_length") != F.col("actual_length")))


def received_items_routing(spark: SparkSession, tables_dir: str,
                           default_route: str = "default") -> DataFrame:
    """Received checks per processing route of their payor routing number."""
    items = cash_letter_items(spark, tables_dir).select(
        F.concat("payor_routing", "check_digit").alias("routing_number"), "amount")
    routed = lookup(items, read_table(spark, tables_dir, "routes"), "routing_number", "route",
                    default_route)
    return routed.groupBy("route").agg(F.count(F.lit(1)).alias("items"),
                                       F.sum("amount").alias("total_amount"))


def resent_file_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Items of resent files that repeat an item of an earlier file.

    Files are ordered by the time of receipt, then by name.  A file is resent
    when its header says so (``Y``).  Two items are the same check when payor
    routing, check digit and on-us field agree, whatever their amounts; an
    empty on-us field matches nothing.  The first occurrence of each check is
    found by one aggregation, so a check that many files repeat costs one row.
    """
    files = read_table(spark, tables_dir, "file_deliveries")
    records = parse_records(files.select("file_name", "content")).filter(F.col("valid") & is_type("01", "25"))
    amount = as_amount(digits_to_long(field(6)))
    check = [field(i).alias(name) for i, name in zip((3, 4, 5), SAME_CHECK)]
    resent = (records.filter(is_type("01")).groupBy("file_name")
                     .agg(F.min(F.struct("line_no", (field(7) == "Y").alias("resent"))).alias("header"))
                     .filter("header.resent").select("file_name"))
    items = (records.filter(is_type("25")).select("file_name", "line_no", amount.alias("amount"), *check)
                    .filter("on_us <> ''").join(files.select("file_name", "received_at"), "file_name"))
    first = items.groupBy(*SAME_CHECK).agg(
        F.min(F.struct("received_at", "file_name", "line_no", "amount")).alias("first"))
    return (items.join(resent, "file_name", "left_semi").join(first, SAME_CHECK)
                 .filter(F.col("first.file_name") != F.col("file_name"))
                 .select("file_name", "line_no", F.col("first.file_name").alias("earlier_file"),
                         F.col("first.line_no").alias("earlier_line"), "amount",
                         F.col("first.amount").alias("earlier_amount")))


def judge_received_checks(records: DataFrame, failed_units: DataFrame, files: DataFrame) -> DataFrame:
    """Each item's ``outcome``: ``held`` when a control of its file fails,
    ``accepted`` for the first item of a check, else ``repeated``.

    ``files`` (``file_name, received_at``) gives the order of receipt; items of
    held files never make a later copy a repeat.  The first item of each check
    is found by one aggregation and joined back by its place, a unique key, so
    a check that many files repeat stays in no single task.
    """
    items = records.filter(F.col("valid") & is_type("25")).select(
        "file_name", "line_no", as_amount(digits_to_long(field(6))).alias("amount"),
        *[field(i).alias(name) for i, name in zip((3, 4, 5), SAME_CHECK)])
    held = failed_units.select("file_name", F.lit(True).alias("held")).distinct()
    judged = items.join(held, "file_name", "left").join(files.select("file_name", "received_at"), "file_name")
    first = (judged.filter("held IS NULL AND on_us <> ''").groupBy(*SAME_CHECK)
                   .agg(F.min(F.struct("received_at", "file_name", "line_no")).alias("at"))
                   .select("at.file_name", "at.line_no", F.lit(True).alias("first")))
    outcome = (F.when(F.col("held"), "held").when(F.col("first") | (F.col("on_us") == ""), "accepted")
                .otherwise("repeated"))
    return judged.join(first, ["file_name", "line_no"], "left").select(
        "file_name", "line_no", outcome.alias("outcome"), F.concat("routing", "digit").alias("routing_number"), "amount")


def received_check_processing(spark: SparkSession, tables_dir: str, output_path: str | None = None,
                              default_route: str = "default") -> DataFrame:
    """Take delivered files from receipt to routing; one row per item.

    Every run writes a new version below ``output_path`` (by default a folder
    per input below the checkpoint root): ``checks`` (every item with its
    outcome and route, the rows returned), ``accepted`` (the accepted checks, a
    folder for each route), ``held`` (the failing controls of held files) and
    ``malformed`` (quarantined lines with a reason).  Files are parsed once;
    the later steps read the parsed records, without their images.
    """
    files = read_table(spark, tables_dir, "file_deliveries")
    folder = new_version(output_path or output_folder(spark, "received_checks", tables_dir))

    def store(df: DataFrame, name: str, *partitions: str) -> DataFrame:
        df.write.partitionBy(*partitions).parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    parsed = parse_records(files.select("file_name", "content"))
    records = store(parsed.filter(~F.col("valid") | ~is_type("50", "52")), "records")
    store(records.filter("NOT valid").select("file_name", "line_no", "record_type", "fields", "error"), "malformed")
    failed = store(unit_totals(records, files).filter("status = 'FAILED'"), "held")
    judged = judge_received_checks(records, failed, files)
    routed = lookup(judged, read_table(spark, tables_dir, "routes"), "routing_number", "route", default_route)
    checks = store(routed.select("file_name", "line_no", "outcome",
                                 F.when(F.col("outcome") == "accepted", F.col("route")).alias("route"), "amount"), "checks")
    store(checks.filter("outcome = 'accepted'").select("*", F.col("route").alias("to")), "accepted", "to")
    return checks
