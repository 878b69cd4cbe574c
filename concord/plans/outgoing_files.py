"""Build outgoing check-exchange files from ``check_items``.

Records, in file order: 01 file header; per cash letter a 10 header, per
bundle a 20 header, per item its 25 detail and 50 / 52 image views, then the
bundle's 70 control; the letter's 90 control; last the 99 file control.
Identical repeated item rows (rescans) are sent once.
"""

from __future__ import annotations

import datetime as dt

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from concord.functions.codecs import base64_unbroken, text_or_empty, yyyymmdd, zero_pad
from concord.operators.capacity import capacity_parts
from concord.operators.sequence import position_within
from concord.session import ensure_checkpoint_dir, output_folder, work_folder
from concord.sources.tables import read_table
from concord.sources.versions import folder_to_place, new_version, place, replace_table

DEFAULT_CREATED = dt.datetime(2026, 10, 1, 6, 0, 0)
ITEM_COLUMNS = ("item_id", "file_id", "letter_no", "bundle_id", "dest_routing", "origin_routing",
                "business_date", "routing_number", "routing_check_digit", "account_number",
                "check_number", "amount")


def distinct_items(spark: SparkSession, tables_dir: str, images: bool = False) -> DataFrame:
    """Items once each.  Rows sharing an item id are identical copies
    (rescans), so one row per item id is kept: the de-duplication hashes a
    single long rather than every column, and images are read only when
    needed."""
    cols = [*ITEM_COLUMNS, *(("front_image", "back_image") if images else ())]
    return read_table(spark, tables_dir, "check_items").select(*cols).dropDuplicates(["item_id"])


def cents(amount: Column) -> Column:
    """Amount times 100 as an exact integer (19.99 gives 1999)."""
    return (amount * F.lit(100)).cast("long")


def control_totals_from(items: DataFrame) -> DataFrame:
    """Item count and amount per bundle, cash letter and file.

    Bundles are summed from the items; letters and files from the (small)
    bundle totals, instead of expanding every item row to three levels.
    """
    bundle = items.groupBy("file_id", "letter_no", "bundle_id").agg(
        F.count(F.lit(1)).alias("item_count"), F.sum("amount").alias("total_amount"))
    letter = bundle.groupBy("file_id", "letter_no").agg(
        F.sum("item_count").alias("item_count"), F.sum("total_amount").alias("total_amount"))
    file = bundle.groupBy("file_id").agg(
        F.sum("item_count").alias("item_count"), F.sum("total_amount").alias("total_amount"))
    cols = ["level", "file_id", "letter_no", "bundle_id", "item_count", "total_amount"]
    amount = F.col("total_amount").cast("decimal(20,2)")
    return (bundle.select(F.lit("bundle").alias("level"), "file_id", "letter_no", "bundle_id",
                          "item_count", amount.alias("total_amount"))
            .unionByName(letter.select(F.lit("cash_letter").alias("level"), "file_id", "letter_no",
                                       F.lit(None).cast("string").alias("bundle_id"), "item_count",
                                       amount.alias("total_amount")))
            .unionByName(file.select(F.lit("file").alias("level"), "file_id",
                                     F.lit(None).cast("int").alias("letter_no"),
                                     F.lit(None).cast("string").alias("bundle_id"), "item_count",
                                     amount.alias("total_amount")))
            .select(*cols))


def control_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Item count and amount total per bundle, cash letter and file."""
    return control_totals_from(distinct_items(spark, tables_dir))


def header_lines(items: DataFrame, created: dt.datetime = DEFAULT_CREATED) -> DataFrame:
    """The 01, 10 and 20 header records of every file, letter and bundle.

    Routing numbers and business date are the file's: one aggregate per
    file (pre-combined on every task), joined back to its letters and
    bundles.
    """
    cd, ct = created.strftime("%Y%m%d"), created.strftime("%H%M")
    files = items.groupBy("file_id").agg(
        F.min("dest_routing").alias("dest"), F.min("origin_routing").alias("origin"),
        yyyymmdd(F.min("business_date")).alias("bd"))
    bundles = (items.select("file_id", "letter_no", "bundle_id").distinct()
                    .join(files, "file_id"))
    letters = bundles.select("file_id", "letter_no", "dest", "origin", "bd").distinct()
    dest, origin, bd = F.col("dest"), F.col("origin"), F.col("bd")
    h01 = files.select("file_id", F.lit("01").alias("record_type"),
                       F.lit(None).cast("int").alias("letter_no"),
                       F.lit(None).cast("string").alias("bundle_id"),
                       F.concat_ws(",", F.lit("01"), F.lit("03"), F.lit("P"), text_or_empty(dest),
                                   text_or_empty(origin), F.lit(cd), F.lit(ct), F.lit("N"))
                        .alias("line"))
    h10 = letters.select("file_id", F.lit("10").alias("record_type"), "letter_no",
                         F.lit(None).cast("string").alias("bundle_id"),
                         F.concat_ws(",", F.lit("10"), F.lit("01"), text_or_empty(dest),
                                     text_or_empty(origin), text_or_empty(bd), F.lit(cd), F.lit(ct))
                          .alias("line"))
    h20 = bundles.select("file_id", F.lit("20").alias("record_type"), "letter_no", "bundle_id",
                         F.concat_ws(",", F.lit("20"), F.lit("01"), text_or_empty(dest),
                                     text_or_empty(origin), text_or_empty(bd), F.lit(cd),
                                     text_or_empty(F.col("bundle_id"))).alias("line"))
    return h01.unionByName(h10).unionByName(h20)


def cash_letter_headers(spark: SparkSession, tables_dir: str,
                        created: dt.datetime = DEFAULT_CREATED) -> DataFrame:
    """File, cash-letter and bundle header records of the outgoing items."""
    return header_lines(distinct_items(spark, tables_dir), created)


def detail_line(seq: Column) -> Column:
    """The 25 record: on-us field is account then check number, cents padded
    to 10 digits, sequence to 6 (never cut); NULL fields are empty."""
    return F.concat_ws(",", F.lit("25"), F.lit(""), F.lit("0"),
                       text_or_empty(F.col("routing_number")),
                       text_or_empty(F.col("routing_check_digit")),
                       F.concat(text_or_empty(F.col("account_number")),
                                text_or_empty(F.col("check_number"))),
                       zero_pad(cents(F.col("amount")), 10), zero_pad(seq, 6),
                       F.lit("G"), F.lit("1"), F.lit("1"))


def with_sequence(items: DataFrame) -> DataFrame:
    """Each item's 1-based position within its file, by item id."""
    return position_within(items, "file_id", "item_id", "sequence")


def check_detail_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The check detail record of every distinct outgoing item."""
    seq = with_sequence(distinct_items(spark, tables_dir))
    return seq.select("file_id", "item_id", "sequence", detail_line(F.col("sequence")).alias("line"))


def image_line(indicator: str, record_type: str, image: Column) -> Column:
    return F.concat_ws(",", F.lit(record_type), F.lit(indicator),
                       text_or_empty(F.col("origin_routing")),
                       text_or_empty(yyyymmdd(F.col("business_date"))), F.lit("00"), F.lit("00"),
                       F.octet_length(image).cast("string"), base64_unbroken(image))


def image_rows(items: DataFrame) -> DataFrame:
    """Front (50) and back (52) image view rows; a NULL image has no row."""
    sides = F.array(
        F.when(F.col("front_image").isNotNull(),
               F.struct(F.lit("50").alias("record_type"),
                        image_line("1", "50", F.col("front_image")).alias("line"))),
        F.when(F.col("back_image").isNotNull(),
               F.struct(F.lit("52").alias("record_type"),
                        image_line("0", "52", F.col("back_image")).alias("line"))))
    return items.select("item_id", "file_id", "letter_no", "bundle_id",
                        F.inline(F.array_compact(sides)))


def image_view_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Front and back image view records of every distinct outgoing item."""
    return image_rows(distinct_items(spark, tables_dir, images=True)).select(
        "item_id", "record_type", "line")


def control_lines(items: DataFrame) -> DataFrame:
    """The 70, 90 and 99 control records with their sort positions."""
    c = F.coalesce(cents(F.col("amount")), F.lit(0))
    bundle = items.groupBy("file_id", "letter_no", "bundle_id").agg(
        F.count(F.lit(1)).alias("items"), F.sum(c).alias("cents"))
    letter = bundle.groupBy("file_id", "letter_no").agg(
        F.count(F.lit(1)).alias("bundles"), F.sum("items").alias("items"),
        F.sum("cents").alias("cents"))
    file = letter.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("letters"), F.sum("bundles").alias("bundles"),
        F.sum("items").alias("items"), F.sum("cents").alias("cents"))
    c12 = zero_pad(F.col("cents"), 12)
    n = F.col("items").cast("string")
    l70 = F.concat_ws(",", F.lit("70"), n, n, c12, c12, *[F.lit("0")] * 5)
    l90 = F.concat_ws(",", F.lit("90"), F.col("bundles").cast("string"), n, c12, c12,
                      *[F.lit("0")] * 7)
    l99 = F.concat_ws(",", F.lit("99"), F.col("letters").cast("string"),
                      F.col("bundles").cast("string"), n, c12, c12, *[F.lit("0")] * 27)
    return (bundle.select("file_id", "letter_no", "bundle_id", F.lit("70").alias("record_type"),
                          l70.alias("line"))
            .unionByName(letter.select("file_id", "letter_no",
                                       F.lit(None).cast("string").alias("bundle_id"),
                                       F.lit("90").alias("record_type"), l90.alias("line")))
            .unionByName(file.select("file_id", F.lit(None).cast("int").alias("letter_no"),
                                     F.lit(None).cast("string").alias("bundle_id"),
                                     F.lit("99").alias("record_type"), l99.alias("line"))))


def file_lines(items: DataFrame, created: dt.datetime = DEFAULT_CREATED) -> DataFrame:
    """All lines of every outgoing file with their line numbers.

    Every line gets sort keys: letter section (0 header, 1 letters, 2 file
    control), letter number, bundle section (0 header, 1 bundles, 2
    control), bundle id, item section (0 header, 1 items, 2 control), item
    id and the record's place within the item (25, 50, 52).  Line numbers
    are positions in that order within the file.
    """
    seq = with_sequence(items)
    detail = seq.select("file_id", "letter_no", "bundle_id", "item_id",
                        F.lit("25").alias("record_type"), detail_line(F.col("sequence")).alias("line"))
    images = image_rows(items).select("file_id", "letter_no", "bundle_id", "item_id",
                                      "record_type", "line")
    none_item = F.lit(None).cast("long").alias("item_id")
    headers = header_lines(items, created).select("file_id", "letter_no", "bundle_id", none_item,
                                                  "record_type", "line")
    controls = control_lines(items).select("file_id", "letter_no", "bundle_id", none_item,
                                           "record_type", "line")
    lines = detail.unionByName(images).unionByName(headers).unionByName(controls)
    rt = F.col("record_type")
    keyed = lines.select(
        "file_id", "line", "record_type",
        F.when(rt == "01", 0).when(rt == "99", 2).otherwise(1).alias("k_letter"),
        "letter_no",
        F.when(rt == "10", 0).when(rt == "90", 2).otherwise(1).alias("k_bundle"),
        "bundle_id",
        F.when(rt == "20", 0).when(rt == "70", 2).otherwise(1).alias("k_item"),
        "item_id",
        F.when(rt == "52", 2).when(rt == "50", 1).otherwise(0).alias("k_rec"))
    order = ["k_letter", "letter_no", "k_bundle", "bundle_id", "k_item", "item_id", "k_rec"]
    w = Window.partitionBy("file_id").orderBy(*order)
    return keyed.select("file_id", F.row_number().over(w).cast("int").alias("line_no"), "line")


def cash_letter_write(spark: SparkSession, tables_dir: str, output_path: str | None = None,
                      created: dt.datetime = DEFAULT_CREATED) -> DataFrame:
    """Write one ordered text file per file id and return its lines.

    The file of an id lies in ``<output_path>/file_id=<id>/`` (by default a
    folder per input below the checkpoint root) and replaces the one that an
    earlier run wrote there; files of other ids stay.  Each file is written by
    one task, in line order, every line ending in a newline.  The returned
    lines are read back from the files.
    """
    items = distinct_items(spark, tables_dir, images=True)
    path = output_path or output_folder(spark, "outgoing_files", tables_dir)
    replace_files(spark, items, path, created)
    return written_lines(spark, path).join(items.select("file_id").distinct(), "file_id", "left_semi")


def replace_files(spark: SparkSession, items: DataFrame, path: str, created: dt.datetime = DEFAULT_CREATED,
                  keep_others: bool = True) -> None:
    """Write the files of ``items`` and put each in the place of its former one.
    Files of other ids stay or, without ``keep_others``, give way too."""
    written = folder_to_place(spark, path)
    write_files(file_lines(items, created), written)
    place(spark, written, path, keep_others)


def write_files(lines: DataFrame, path: str) -> None:
    (lines.repartition("file_id")
          .sortWithinPartitions("file_id", "line_no")
          .select("file_id", "line")
          .write.option("lineSep", "\n")
          .partitionBy("file_id")
          .text(path))


def written_lines(spark: SparkSession, path: str) -> DataFrame:
    """The lines of written files, numbered from 1 per file as stored."""
    files = read_written_files(spark, path)
    pieces = files.select(F.col("file_name").alias("file_id"),
                          F.posexplode(F.split(F.col("content"), "\n")).alias("pos", "line"))
    return (pieces.filter(F.col("line") != "")
                  .select("file_id", (F.col("pos") + 1).cast("int").alias("line_no"), "line"))


def read_written_files(spark: SparkSession, path: str) -> DataFrame:
    """Written files back as ``file_name, content``, the file id as the name."""
    # a stated schema keeps ids made of digits as they are, zeros included
    raw = spark.read.schema("value string, file_id string").text(path, wholetext=True)
    return raw.select(F.col("file_id").alias("file_name"),
                      F.col("value").alias("content"))


def dispatch_outcomes(items: DataFrame, attempts: DataFrame, routes: DataFrame) -> DataFrame:
    """Add ``outcome``: ``not_scanned`` without an attempt, ``scan_failed`` without
    a successful one, ``internal`` for own payors, else ``sent``."""
    scanned = attempts.groupBy(F.col("item_id").alias("_item")).agg(
        F.coalesce(F.bool_or("success"), F.lit(False)).alias("_scanned"))
    own = routes.filter("route = 'own'").select(F.col("routing_number").alias("_payor"))
    return (items.join(scanned, F.col("item_id") == F.col("_item"), "left")
                 .join(own, F.col("routing_number") == F.col("_payor"), "left")
                 .withColumn("outcome", F.when(F.col("_item").isNull(), "not_scanned").when(~F.col("_scanned"), "scan_failed")
                                         .when(F.col("_payor").isNotNull(), "internal").otherwise("sent"))
                 .drop("_item", "_scanned", "_payor"))


def outgoing_check_processing(spark: SparkSession, tables_dir: str, output_path: str | None = None,
                              created: dt.datetime = DEFAULT_CREATED) -> DataFrame:
    """Take outgoing checks from scanning to dispatch; one row per check with its
    ``outcome`` and, once sent, its ``sequence`` within its file.

    Below ``output_path`` (by default a folder per input below the checkpoint
    root), each replaced by a later run: ``files`` (the exchange files of the
    sent checks), ``internal`` (checks on accounts of the own bank), ``held``
    (those without a successful scan) and ``checks`` (the rows returned).  The
    written files are read back, and the run fails if a control total does not
    match the items of its unit.
    """
    from concord.plans.received_files import parse_records, unit_totals

    path = (output_path or output_folder(spark, "outgoing_checks", tables_dir)).rstrip("/")
    ensure_checkpoint_dir(spark)
    judged = dispatch_outcomes(distinct_items(spark, tables_dir), read_table(spark, tables_dir, "scan_attempts"),
                               read_table(spark, tables_dir, "routes")).checkpoint()
    sent = judged.filter("outcome = 'sent'").select("item_id")
    replace_files(spark, distinct_items(spark, tables_dir, images=True).join(sent, "item_id", "left_semi"),
                  f"{path}/files", created, keep_others=False)
    files = read_written_files(spark, f"{path}/files")
    failed = unit_totals(parse_records(files), files).filter("status <> 'PASSED'").first()
    if failed:
        raise RuntimeError(f"the controls of file {failed.file_name} do not match its items")
    replace_table(judged.filter("outcome = 'internal'"), f"{path}/internal")
    replace_table(judged.filter("outcome IN ('not_scanned', 'scan_failed')"), f"{path}/held")
    places = with_sequence(judged.filter("outcome = 'sent'").select("file_id", "item_id")).select("item_id", "sequence")
    return replace_table(judged.select("item_id", "outcome").join(places, "item_id", "left"), f"{path}/checks")


CONTROL_TOTALS_SQL = """
WITH i AS (SELECT DISTINCT item_id, file_id, letter_no, bundle_id, amount FROM check_items)
SELECT 'bundle', file_id, letter_no, bundle_id, count(*), sum(amount) FROM i GROUP BY 2, 3, 4
UNION ALL
SELECT 'cash_letter', file_id, letter_no, NULL, count(*), sum(amount) FROM i GROUP BY 2, 3
UNION ALL
SELECT 'file', file_id, NULL, NULL, count(*), sum(amount) FROM i GROUP BY 2
"""

HEADERS_SQL = """
WITH i AS (SELECT DISTINCT item_id, file_id, letter_no, bundle_id, dest_routing, origin_routing,
                  business_date FROM check_items),
     f AS (SELECT file_id, min(dest_routing) AS d, min(origin_routing) AS o,
                  strftime(min(business_date), '%Y%m%d') AS bd FROM i GROUP BY 1)
SELECT file_id, '01', NULL, NULL, '01,03,P,' || d || ',' || o || ',20261001,0600,N' FROM f
UNION ALL
SELECT DISTINCT i.file_id, '10', letter_no, NULL,
       '10,01,' || d || ',' || o || ',' || bd || ',20261001,0600'
FROM i JOIN f USING (file_id)
UNION ALL
SELECT DISTINCT i.file_id, '20', letter_no, bundle_id,
       '20,01,' || d || ',' || o || ',' || bd || ',20261001,' || bundle_id
FROM i JOIN f USING (file_id)
"""

CHECK_DETAIL_SQL = """
WITH i AS (SELECT DISTINCT item_id, file_id, routing_number, routing_check_digit, account_number,
                  check_number, amount FROM check_items)
SELECT file_id, item_id, CAST(row_number() OVER (PARTITION BY file_id ORDER BY item_id) AS INT),
       '25,,0,' || coalesce(routing_number, '') || ',' || coalesce(routing_check_digit, '') || ','
       || coalesce(account_number, '') || coalesce(check_number, '') || ','
       || coalesce(lpad(CAST(CAST(amount * 100 AS BIGINT) AS VARCHAR), 10, '0'), '') || ','
       || lpad(CAST(row_number() OVER (PARTITION BY file_id ORDER BY item_id) AS VARCHAR), 6, '0')
       || ',G,1,1'
FROM i
"""

IMAGE_VIEW_SQL = """
WITH i AS (SELECT DISTINCT item_id, origin_routing, business_date, front_image, back_image
           FROM check_items)
SELECT item_id, '50', '50,1,' || origin_routing || ',' || strftime(business_date, '%Y%m%d')
       || ',00,00,' || octet_length(front_image) || ',' || to_base64(front_image)
FROM i WHERE front_image IS NOT NULL
UNION ALL
SELECT item_id, '52', '52,0,' || origin_routing || ',' || strftime(business_date, '%Y%m%d')
       || ',00,00,' || octet_length(back_image) || ',' || to_base64(back_image)
FROM i WHERE back_image IS NOT NULL
"""


def cash_letter_round_trip(spark: SparkSession, tables_dir: str,
                           output_path: str | None = None) -> DataFrame:
    """Write the outgoing files, read them back, and compare per file.

    Reads use the received-file jobs (records, items, control check), so a
    writer and reader that disagree show up as unequal counts, cents or
    images, or a failed control.
    """
    from concord.plans.received_files import items_from_records, parse_records, unit_totals

    items = distinct_items(spark, tables_dir, images=True)
    path = new_version(output_path or work_folder(spark, "round_trip", fresh=True))
    write_files(file_lines(items, DEFAULT_CREATED), path)
    files = read_written_files(spark, path)
    records = parse_records(files)
    read_items = items_from_records(records)
    written = (with_sequence(items)
               .select("file_id", "sequence", "item_id",
                       F.coalesce(cents(F.col("amount")), F.lit(0)).alias("c"),
                       F.col("front_image").alias("fw"), F.col("back_image").alias("bw")))
    got = read_items.select(F.col("file_name").alias("file_id"), "sequence",
                            (F.col("amount") * 100).cast("long").alias("c_read"),
                            F.col("front_image").alias("fr"), F.col("back_image").alias("br"))
    matched = written.join(got, ["file_id", "sequence"], "full")
    same = (F.col("fw").eqNullSafe(F.col("fr")) & F.col("bw").eqNullSafe(F.col("br"))
            & F.col("item_id").isNotNull())
    per_file = matched.groupBy("file_id").agg(
        F.count("item_id").alias("items_written"),
        F.count("c_read").alias("_n_read_amounts"),
        F.sum("c").alias("cents_written"),
        F.coalesce(F.sum("c_read"), F.lit(0)).alias("cents_read"),
        F.bool_and(same).alias("images_equal"))
    counted = read_items.groupBy(F.col("file_name").alias("file_id")).agg(
        F.count(F.lit(1)).alias("items_read"))
    controls = unit_totals(records, files).groupBy(F.col("file_name").alias("file_id")).agg(
        F.bool_and(F.col("status") == "PASSED").alias("controls_pass"))
    return (per_file.join(counted, "file_id", "left").join(controls, "file_id", "left")
                    .select("file_id", F.col("items_written").cast("long"),
                            F.coalesce("items_read", F.lit(0)).cast("long").alias("items_read"),
                            F.col("cents_written").cast("long"), F.col("cents_read").cast("long"),
                            "images_equal",
                            F.coalesce("controls_pass", F.lit(False)).alias("controls_pass")))


def walk_file(cap: int):
    """The greedy split of one file's items, item by item."""
    def split(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("item_id", kind="mergesort")
        parts, part, fill = [], 1, 0
        for i, value in enumerate(pdf["c"].tolist()):
            if i and fill + value > cap:
                part, fill = part + 1, 0
            fill += value
            parts.append(part)
        return pdf[["file_id", "item_id"]].assign(part_no=parts)
    return split


def file_split_by_capacity(spark: SparkSession, tables_dir: str,
                           cap_cents: int = 999_999_999_999) -> DataFrame:
    """Split each outgoing file, in item order, into consecutive parts whose
    cent totals stay within ``cap_cents`` (the 12-digit control field).

    The split is greedy: an item joins the current part unless that would
    pass the cap.  One aggregation tells the files that fit as a whole.  The
    others are split by ``operators.capacity``, which spreads a file over many
    tasks.  Only a file with a negative amount, whose running total can fall, is
    walked item by item in one task.
    """
    items = distinct_items(spark, tables_dir).select(
        "file_id", "item_id", F.coalesce(cents(F.col("amount")), F.lit(0)).alias("c"))
    totals = items.groupBy("file_id").agg(F.min("c").alias("least"), F.sum("c").alias("total"))
    form = F.when(F.col("least") < 0, "falling").when(F.col("total") > cap_cents, "large").otherwise("whole")
    ensure_checkpoint_dir(spark)
    forms = totals.select("file_id", form.alias("form")).checkpoint()
    judged = items.join(forms, "file_id")
    split = judged.filter("form = 'whole'").select("file_id", "item_id", F.lit(1).alias("part_no"))
    if not forms.filter("form = 'large'").isEmpty():
        parts = capacity_parts(judged.filter("form = 'large'").drop("form"), "file_id", "item_id", "c", cap_cents)
        split = split.unionByName(parts.select("file_id", "item_id", F.col("part_no").cast("int")))
    walked = judged.filter("form = 'falling'").drop("form").groupBy("file_id").applyInPandas(
        walk_file(cap_cents), "file_id string, item_id long, part_no int")
    return split.unionByName(walked)


OUTGOING_CHECKS_SQL = """
WITH i AS (SELECT DISTINCT item_id, file_id, routing_number FROM check_items),
     a AS (SELECT item_id, coalesce(bool_or(success), false) AS ok FROM scan_attempts WHERE item_id IS NOT NULL GROUP BY 1),
     o AS (SELECT i.item_id, file_id, CASE WHEN a.item_id IS NULL THEN 'not_scanned' WHEN NOT ok THEN 'scan_failed'
                  WHEN route = 'own' THEN 'internal' ELSE 'sent' END AS outcome
           FROM i LEFT JOIN a USING (item_id) LEFT JOIN routes USING (routing_number))
SELECT item_id, outcome, CASE WHEN outcome = 'sent' THEN row_number() OVER (PARTITION BY file_id, outcome ORDER BY item_id) END
FROM o
"""
