"""Jobs over a folder of tables: `documents`, `labels` and `embeddings`.

Each takes the session and the folder and returns one row per document, vector
found or piece. Vocabulary files come from the folder in `TOKENIZER_DIR`.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from freqmoments.llm import filter_audit, frames, language_model, licences, neighbours, packing, quality, sharding, simhash, token_files, tokens, toxicity, tree

#: Shards that documents go to.
SHARDS = 8
#: Tokens in a packed sequence, and the id after each document there.
SEQUENCE, SEPARATOR = 4096, 2
#: The id after each document in token files.
END = 1
#: Scores from which a document counts as toxic, and as good.
TOXIC, GOOD = 0.7, 0.5


def vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def scored(docs: DataFrame, score: Column, least: float) -> DataFrame:
    rows = docs.select("doc_id", frames.held_out(F.col("doc_id")).alias("held_out"), score.alias("score"))
    return rows.withColumn("predicted", (F.col("score") >= least).cast("int"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, by a lexicon learned from two thirds of the labels."""
    docs = table(spark, folder, "documents")
    lexicon = toxicity.learn(docs, table(spark, folder, "labels"))
    return scored(docs, toxicity.score(F.col("text"), lexicon), TOXIC)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, by a discriminant fitted on two thirds of the labels."""
    docs = table(spark, folder, "documents")
    model = quality.fit(docs, table(spark, folder, "labels"))
    return scored(docs, quality.score(F.col("text"), model), GOOD)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its SimHash fingerprint and the smallest id of its group."""
    found = simhash.near_duplicates(table(spark, folder, "documents"))
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def encoded_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    coded = tree.encode_documents(table(spark, folder, "documents"), vocabulary())
    return coded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard and slot of every document, and its shard if one more were added."""
    found = sharding.assign_shards(table(spark, folder, "documents"), SHARDS)
    return found.withColumn("law", F.lit("key")).select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors to each whose id is divisible by 100."""
    vectors = table(spark, folder, "embeddings")
    return neighbours.nearest(vectors, vectors.where("vec_id % 100 = 0"))


def packed_documents(docs: DataFrame) -> DataFrame:
    """Where each piece of every document lies in sequences of `SEQUENCE` tokens.

    A document is its token ids and a separator, cut every `SEQUENCE` ids.
    """
    docs = docs.select("doc_id", tokens.encode_text(F.col("text"), vocabulary()).alias("ids"))
    ids = F.concat("ids", F.lit(bytearray(SEPARATOR.to_bytes(4, "little"))))
    docs = docs.select("doc_id", ids.alias("ids"), (F.octet_length(ids) / 4).cast("long").alias("doc_tokens"))
    cuts = docs.select("*", F.explode(F.sequence(F.lit(0).cast("long"), F.col("doc_tokens") - 1, F.lit(SEQUENCE).cast("long"))).alias("start"))
    piece = F.substring("ids", (F.col("start") * 4 + 1).cast("int"), F.lit(SEQUENCE * 4))
    pieces = cuts.select(
        "doc_id", "start", F.least(F.col("doc_tokens") - F.col("start"), F.lit(SEQUENCE)).alias("length"), F.crc32(piece).alias("ids_crc32"), "doc_tokens"
    )
    return packing.pack(frames.settled(pieces), SEQUENCE, order=("doc_id", "start", "ids_crc32"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """`packed_documents` for the whole table."""
    return packed_documents(table(spark, folder, "documents"))


def licence_statements(spark: SparkSession, folder: str) -> DataFrame:
    """Licences that each document names, and where."""
    return licences.summary(licences.scan(table(spark, folder, "documents")))


def stored_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Place, length and checksum of every document's ids, read back from token files."""
    files = frames.shared_folder(spark)
    token_files.write(table(spark, folder, "documents"), files, vocabulary(), END)
    found = token_files.read(spark, files)
    return found.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def text_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """How probable every text is, by word counts and by an attention model that both
    learn from six sevenths of the documents."""
    kept = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 != 2
    return language_model.score(table(spark, folder, "documents"), kept, vocabulary())


def filter_costs(spark: SparkSession, folder: str) -> DataFrame:
    """What each text filter removes from the documents of each language, in every order of the filters."""
    return filter_audit.audit(table(spark, folder, "documents"), table(spark, folder, "labels"))
