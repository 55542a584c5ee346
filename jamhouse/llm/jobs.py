"""Jobs that run each operator on a full table in a corpus directory, using production settings."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    crc32,
    floor,
    get,
    lit,
    lower,
    lpad,
    posexplode,
    transform,
    try_add,
    try_multiply,
    try_subtract,
    when,
    zip_with,
)

from jamhouse.llm import (
    collocations,
    decontamination,
    language,
    language_model,
    mixing,
    pseudonyms,
    quality,
    simhash,
    token_counts,
    token_store,
    toxicity,
    whitening,
    wrappers,
)
from jamhouse.llm.corpus import CorpusReader
from jamhouse.llm.encoding import read_tokenizer
from jamhouse.session import new_scratch_path

log = logging.getLogger(__name__)

END_OF_DOCUMENT = 2
# Output directory for the token store, which must be new. Defaults to a scratch path in the shared directory.
TOKEN_STORE_SETTING = "spark.jamhouse.tokens.path"
MIX = mixing.MixConfig(weights=(5, 2, 1), max_copies=3)
SIMHASH_PARAMS = {"shingle_words": 3, "max_distance": 2}
TOXICITY_THRESHOLD = 0.5
COLLOCATIONS_PER_LANGUAGE = 2000
# Embeddings are whitened in fixed point, as floor(scale * value) + offset, so that their sums can be audited exactly.
WHITENED_COMPONENTS = 8
FIXED_POINT_SCALE = 1024
FIXED_POINT_OFFSET = 100_000
# Spark redacts settings with "secret" in their names. The fallback key is insecure and only suitable for trial runs.
PSEUDONYM_KEY_SETTING = "spark.jamhouse.pseudonyms.secret"
TRIAL_KEY = "not secret"
DAY_FIRST_SETTING = "spark.jamhouse.pseudonyms.dayFirst"


def extract_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the article text from each web page, removing site boilerplate."""
    return wrappers.extract_articles(CorpusReader(spark, data_dir).pages)


def store_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the token ids of all documents to a new store, then read it back and summarise each document."""
    return write_and_read_tokens(CorpusReader(spark, data_dir).documents)


def write_and_read_tokens(docs: DataFrame) -> DataFrame:
    """Write a token store, and read each document's ``start``, ``n_tokens`` and ``ids_crc32`` back from it."""
    spark = docs.sparkSession
    path = spark.conf.get(TOKEN_STORE_SETTING, None) or new_scratch_path(
        spark, "token-store"
    )
    token_store.write_tokens(docs, path, read_tokenizer(), END_OF_DOCUMENT)
    log.info("Wrote the token store %s", path)
    stored = token_store.read_tokens(spark, path)
    return stored.select(
        "doc_id", "start", "n_tokens", token_store.ids_crc32("ids").alias("ids_crc32")
    )


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to a mix whose source weights cycle through 5, 2 and 1."""
    return mixing.sample_copy_counts(CorpusReader(spark, data_dir).documents, MIX)


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document, with a third of them ``held_out`` from training."""
    held_out = (crc32(col("doc_id").cast("string").cast("binary")) % 3).eqNullSafe(1)
    docs = CorpusReader(spark, data_dir).documents
    prediction = language.predict("text", language.train(docs.where(~held_out)))
    predictions = docs.select(
        "doc_id", held_out.alias("held_out"), prediction.alias("guess")
    )
    return predictions.select("doc_id", "held_out", "guess.*")


def evaluate_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each document passes the quality rules and resembles those labelled as high quality."""
    corpus = CorpusReader(spark, data_dir)
    docs = corpus.documents
    return quality.evaluate_documents(
        docs, quality.fit_log_ratios(docs, corpus.labels.where("quality = 1"))
    )


def find_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which benchmark items, if any, each document contains."""
    corpus = CorpusReader(spark, data_dir)
    return decontamination.leaks_per_document(corpus.documents, corpus.benchmark)


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash and the minimum id in its near-duplicate group."""
    grouped = simhash.find_near_duplicates(
        CorpusReader(spark, data_dir).documents, **SIMHASH_PARAMS
    )
    return grouped.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity and spam probabilities, flagging it as ``toxic`` at a toxicity of 0.5 or more."""
    corpus = CorpusReader(spark, data_dir)
    docs = corpus.documents
    scored = docs.select(
        "doc_id", harm_probabilities(docs, corpus.labels).alias("chance")
    )
    return scored.select(
        "doc_id",
        (col("chance.toxic") >= TOXICITY_THRESHOLD).alias("toxic"),
        col("chance.toxic").alias("toxic_score"),
        col("chance.spam").alias("spam_score"),
    )


def harm_probabilities(docs: DataFrame, labels: DataFrame) -> Column:
    """Train a classifier chain on ``spam`` (low quality), then ``toxic``, and return its predicted probabilities."""
    categories = labels.select("doc_id", (1 - col("quality")).alias("spam"), "toxic")
    return toxicity.train(docs, categories, ["spam", "toxic"]).probabilities("text")


def pseudonymise_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pseudonymise the addresses, numbers and dates in each text, using the key from the session config."""
    key = spark.conf.get(PSEUDONYM_KEY_SETTING, TRIAL_KEY)
    if key == TRIAL_KEY:
        log.warning(
            "%s is not set, so anyone can turn these pseudonyms back into the values",
            PSEUDONYM_KEY_SETTING,
        )
    day_first = spark.conf.get(DAY_FIRST_SETTING, "false").lower() == "true"
    return pseudonyms.pseudonymise(
        CorpusReader(spark, data_dir).documents, key, day_first=day_first
    )


def count_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the documents and tokens that fit within each context length."""
    histogram = token_counts.compute_length_histogram(
        CorpusReader(spark, data_dir).documents, read_tokenizer()
    )
    return token_counts.compute_truncation_stats(histogram)


def mine_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 2,000 collocations per language, among phrases of up to five words seen at least 100 times."""
    candidates = collocations.find_collocations(CorpusReader(spark, data_dir).documents)
    return collocations.top_collocations(candidates, COLLOCATIONS_PER_LANGUAGE)


def whiten_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each finite embedding's whitened coordinates on the first eight principal components."""

    def to_fixed_point(value: Column) -> Column:
        scaled = value * FIXED_POINT_SCALE
        return (
            when(F.abs(scaled) < 2**53, floor(scaled)).otherwise(scaled)
            + FIXED_POINT_OFFSET
        )

    valid_embeddings = whitening.filter_valid_vectors(
        CorpusReader(spark, data_dir).embeddings, "embedding"
    )
    vectors = valid_embeddings.select(
        "vec_id", transform("embedding", to_fixed_point).alias("x")
    )
    model = whitening.fit(vectors, "x", WHITENED_COMPONENTS)
    df = vectors.withColumns(
        {
            "deviation": _scaled_squared_distance("x", model.moments),
            "white": model.apply("x"),
        }
    )
    return df.select(
        "vec_id", "deviation", posexplode("white").alias("position", "whitened")
    ).select(
        "vec_id",
        (col("position") + 1).alias("component"),
        lit(model.moments.count).cast("long").alias("n"),
        "deviation",
        "whitened",
        get(lit(model.explained.tolist()).cast("array<double>"), "position").alias(
            "explained"
        ),
        lit(whitening.identity_error(df, "white")).alias("identity_error"),
    )


def _scaled_squared_distance(vector_col: str, moments: whitening.Moments) -> Column:
    """Return an integer vector's exact squared distance from the mean times count^2, or null on 64-bit overflow."""

    def squared_difference(value: Column, total: Column) -> Column:
        scaled = try_multiply(value.try_cast("long"), lit(moments.count))
        difference = try_subtract(scaled, total.try_cast("long"))
        return try_multiply(difference, difference)

    squares = zip_with(
        vector_col, lit(moments.sums.tolist()).cast("array<double>"), squared_difference
    )
    return aggregate(
        squares, lit(0).cast("long"), lambda acc, square: try_add(acc, square)
    )


def score_fluency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute every document's log10 probability under a trigram model, with a seventh ``held_out`` from training."""
    held_out = (crc32(col("doc_id").cast("string").cast("binary")) % 7).eqNullSafe(2)
    docs = CorpusReader(spark, data_dir).documents
    path = new_scratch_path(spark, "language-model")
    model, scores = language_model.train_and_score(
        docs.where(~held_out), docs.where(held_out), path
    )
    train_tokens = lit(model.smoothing.words.tokens).cast("long").alias("train_tokens")
    return scores.select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "perplexity",
    )
