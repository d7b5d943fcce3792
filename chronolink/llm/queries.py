"""Corpus queries: each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` is a folder with the corpus tables as Parquet: ``documents``, ``labels``,
``embeddings``, ``pages`` and ``benchmark``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chronolink.llm import (
    byte_pair, decontamination, exact_copies, filter_audit, neighbour_graph, ngram_join, packing,
    pii_surrogates, secret_ownership, subword_quality, toxicity, url_rules, whitening,
)
from chronolink.llm.labelled import held_out


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def exact_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, the group of equal texts and whether it stays."""
    return exact_copies.copy_groups(_table(spark, data_dir, "documents"))


def _joined_spans(spans) -> Column:
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))


def _count_kind(kind: str) -> Column:
    return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document, with how many look live and how many are copied examples."""
    docs = _table(spark, data_dir, "documents")
    found = secret_ownership.secret_ownership(
        docs, owner=F.col("source"), repository=F.concat_ws("/", "source", "lang"))
    base = ("assign", "access", "hex")
    counts = [_count_kind(kind).alias(f"n_{kind}") for kind in base]
    return found.select(
        "doc_id", *counts,
        F.sha2(_joined_spans(F.filter("secrets", lambda s: s["kind"].isin(*base))).cast("binary"), 256).alias("base_sha256"),
        _joined_spans("secrets").alias("spans"),
        F.concat_ws(",", F.transform("secrets", lambda s: s["verdict"])).alias("verdicts"),
        "n_live", "n_copied", "most_repositories",
    )


def documents_with_surrogates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its personal data replaced, and how many mentions were."""
    docs = _table(spark, data_dir, "documents")
    counted = docs.withColumn("n_replaced", pii_surrogates.count_mentions("text"))
    return pii_surrogates.replace_personal_data(counted)


#: Host and path rules of the crawl: what is allowed or blocked.
CRAWL_RULES = (
    ("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"),
    ("block", "net/es/"), ("block", "net/fr/"),
)


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path, fitting rule and verdict for the address of every page."""
    pages = _table(spark, data_dir, "pages").select("page_id", "url")
    return url_rules.judge_urls(pages, CRAWL_RULES).drop("url")


def _judged(docs: DataFrame, test: Column, score: str, least: float) -> DataFrame:
    return docs.select("doc_id", test.alias("held_out"), F.col(score).alias("score"),
                       (F.col(score) >= least).cast("int").alias("predicted"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; a quarter of the ids is kept out of learning."""
    docs, labels = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    test = held_out("doc_id", 4, 2)
    lexicon = toxicity.learn_from(docs, labels.filter(~test))
    return _judged(toxicity.score_toxicity(docs.select("doc_id", "text"), lexicon), test, "toxicity", 0.3)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document; a third of the ids is kept out of learning."""
    docs, labels = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    test = held_out("doc_id", 3, 1)
    model = subword_quality.learn_from(docs, labels.filter(~test))
    return _judged(subword_quality.score_quality(docs.select("doc_id", "text"), model), test, "quality_score", 0.5)


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    return byte_pair.recode_texts(docs).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("token_ids").cast("array<string>")).cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"),
    )


def similar_document_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, its class of similar ones and how many it is linked with."""
    return ngram_join.similar_documents(_table(spark, data_dir, "documents"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where the tokens of every document lie in the packed sequences."""
    packed = packing.pack_documents(_table(spark, data_dir, "documents"))
    return packed.select(*[F.crc32("ids").alias("ids_crc32") if c == "ids" else c for c in packed.columns])


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every vector whose id is divisible by 20."""
    return neighbour_graph.nearest_neighbours(_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding on the strongest components of all, one row per component."""
    white = whitening.whiten(_table(spark, data_dir, "embeddings"))
    each = white.select("vec_id", "n", "deviation", "explained", "identity_error", F.posexplode("whitened").alias("at", "whitened"))
    return each.select("vec_id", (F.col("at") + 1).alias("component"), "n", F.col("deviation").cast("long").alias("deviation"),
                       "whitened", F.get("explained", F.col("at")).alias("explained"), "identity_error")


def filter_order_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each document filter removes at each step of every order, by language."""
    docs, labels = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    return filter_audit.audit_filters(docs, labels, part=F.col("lang"))


def documents_with_test_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, how many of its words stand in passages of benchmark items, and of which items."""
    found = decontamination.find_test_passages(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "item_ids").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"), "spans")
