"""Reading MediaWiki XML history exports with a fixed schema.

The schema is never inferred: a dump in which every page has one revision
would infer ``revision`` as a struct, all-digit titles would infer as numbers,
and timestamps would be parsed too early.  Only the fields the jobs use are
read; other elements and attributes are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

PAGE_DUMP_SCHEMA = (
    "id bigint, title string, "
    "revision array<struct<id: bigint, timestamp: string, text: struct<_VALUE: string, _deleted: string>>>"
)
#: The same with each revision's author: a name, or an address where there was no account.
CONTRIBUTOR_SCHEMA = PAGE_DUMP_SCHEMA.replace("text: struct", "contributor: struct<username: string, ip: string>, text: struct")
CORRUPT_COLUMN = "_corrupt_record"
#: Put before a revision text of white space only while it is parsed.
BLANK_MARK = "\ue000"
#: The opening tag, and the content and end, of such a text; marks of its own count as content.
#: The repeat is possessive, since an ordinary one keeps a stack frame for each character.
BLANK_TEXT = rf"(<text(?:\s[^>]*)?(?<!/)>)({BLANK_MARK}*(?:\s|&#(?:9|10|13|32|x9|x[Aa]|x[Dd]|x20);)++</text>)"
_XML_OPTIONS = {
    # keep revision text exactly, surrounding white space included
    "ignoreSurroundingSpaces": "false",
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT_COLUMN,
}


def read_page_dump(spark: SparkSession, path: str) -> DataFrame:
    """A page dump stored as Parquet with the nested page schema."""
    return spark.read.schema(PAGE_DUMP_SCHEMA).parquet(path)


def _mark_headers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds ``header``: whether a piece is the first of its file, before any page."""
    before = None
    for batch in batches:
        header = []
        for block in zip(batch["file"].to_pylist(), batch["block_start"].to_pylist()):
            header.append(block != before and block[1] == 0)
            before = block
        yield pa.RecordBatch.from_arrays([batch["dump_name"], batch["value"], pa.array(header, pa.bool_())], names=["dump_name", "value", "header"])


def split_xml_pages(spark: SparkSession, path: str) -> DataFrame:
    """Read export files, plain or compressed, as one chunk per page: ``(chunk_id, dump_name, xml)``.

    Files are split at ``<page>``, so a page that is never closed ends where the next one starts and costs no
    other page; its chunk has no ``</page>``.  What follows a closed page is left out, and a file's header is a
    chunk of its own, without a page.  Text input splits large files across tasks, bzip2 ones included,
    where an XML reader takes one file per task.  ``dump_name`` is the file's name without the ending of its compression.
    """
    name = F.regexp_replace("_metadata.file_name", r"\.(bz2|gz|zst|lz4|snappy|deflate)$", "")
    raw = spark.read.option("lineSep", "<page>").text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block_start"), name.alias("dump_name"), "value")
    pieces = raw.mapInArrow(_mark_headers, "dump_name string, value string, header boolean")
    end = F.locate("</page>", F.col("value"))
    page = F.concat(F.lit("<page>"), F.when(end > 0, F.substring(F.col("value"), F.lit(1), end + len("</page>") - 1)).otherwise(F.col("value")))
    return pieces.select(F.monotonically_increasing_id().alias("chunk_id"), "dump_name", F.when(F.col("header"), "").otherwise(page).alias("xml"))


def load_export(spark: SparkSession, path: str, pages_path: str, quarantine_path: str) -> DataFrame:
    """Load the export files at ``path`` into a page table at ``pages_path``, which the snapshot job reads.

    Pages keep ``dump_name``, the file they come from; malformed ones go to ``quarantine_path`` with it and their
    raw text.  Returns the pages read back.
    """
    parsed = parse_page_chunks(split_xml_pages(spark, path)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        bad = F.col("malformed_xml").isNotNull()
        parsed.where(bad).select("dump_name", F.col("malformed_xml").alias("xml")).write.mode("overwrite").parquet(quarantine_path)
        parsed.where(~bad).select("dump_name", "id", "title", "revision").write.mode("overwrite").parquet(pages_path)
    finally:
        parsed.unpersist()
    return spark.read.schema(f"dump_name string, {PAGE_DUMP_SCHEMA}").parquet(pages_path)


def _keep_blank_texts(page_xml: Column) -> Column:
    """Marks revision texts of white space only, which the XML parser would drop."""
    return F.regexp_replace(page_xml, BLANK_TEXT, f"$1{BLANK_MARK}$2")


def _without_mark(revision: Column) -> Column:
    text = revision["text"]["_VALUE"]
    marked = text.startswith(BLANK_MARK) & text.rlike(rf"^{BLANK_MARK}+\s+\z")
    return revision.withField("text._VALUE", F.when(marked, F.substring(text, 2, F.length(text))).otherwise(text))


def parse_page_chunks(chunks: DataFrame, page_schema: str = PAGE_DUMP_SCHEMA) -> DataFrame:
    """Parse ``(chunk_id, dump_name, xml)`` chunks of an export, one ``<page>`` at most each.

    Text before ``<page>`` (the export header) is ignored and chunks without a
    page element (the closing tag) give nothing.  Returns ``chunk_id``, ``dump_name``, the
    page's columns (``page_schema``) and ``malformed_xml``: the chunk as it stands where its page element is
    not well-formed XML, else NULL.  Persist it to use both parts of :func:`split_malformed`.
    """
    start = F.locate("<page>", F.col("xml"))
    page_xml = F.when(start > 0, F.substring(F.col("xml"), start, F.length("xml")))
    schema = f"{page_schema}, {CORRUPT_COLUMN} string"
    # As a generated row the page is parsed once, however many of its columns are read or filtered.
    page = F.inline_outer(F.array(F.from_xml(_keep_blank_texts(F.col("page_xml")), schema, _XML_OPTIONS)))
    parsed = (
        chunks.select("chunk_id", "dump_name", "xml", page_xml.alias("page_xml"))
        .where(F.col("page_xml").isNotNull())
        .select("chunk_id", "dump_name", "xml", page)
    )
    return parsed.select(
        "chunk_id",
        "dump_name",
        "id",
        "title",
        F.coalesce(F.transform("revision", _without_mark), F.array().cast(page_schema.split("revision ")[1])).alias("revision"),
        F.when(F.col(CORRUPT_COLUMN).isNotNull(), F.col("xml")).alias("malformed_xml"),
    )


def split_malformed(parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Pages in the fixed nested schema, and ``(chunk_id, dump_name, xml)`` of malformed chunks."""
    bad = F.col("malformed_xml").isNotNull()
    return (
        parsed.where(~bad).select("id", "title", "revision"),
        parsed.where(bad).select("chunk_id", "dump_name", F.col("malformed_xml").alias("xml")),
    )
