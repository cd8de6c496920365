"""Quality rules: length and repetition limits, then a log-likelihood ratio.

Two multinomials over hashed n-grams are compared: one estimated from trusted documents,
one from the whole corpus. A document's score is the sum of the log ratios of its n-grams
divided by their number, and documents that score under a fixed threshold are rejected.
The n-grams are pairs of neighbouring word endings, which repeat often enough to say something
about words that were never seen before. Everything is a built-in column expression."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainlens.llm.tables import beside, let, sieve, store, words

#: Hash buckets of the multinomials; the log ratios are one array of this length.
BUCKETS = 1 << 14
#: Characters kept from the end of each word.
ENDING = 3
#: Added to every bucket's count, on the trusted sample's scale.
SMOOTHING = 50.0
#: N-grams of ratio zero added to each document, so that a few words decide nothing.
PRIOR_GRAMS = 50
#: Documents scoring below this mean log ratio are rejected.
THRESHOLD = -0.1
#: Limits of the repetition rules.
MIN_WORDS, MAX_REPEATED_PERCENT, WINDOW = 10, 20, 5


def trusted_ids(labels: DataFrame) -> DataFrame:
    """Ids of all documents labelled good."""
    return labels.where("quality = 1 AND doc_id IS NOT NULL").select("doc_id").distinct()


def _buckets(tokens: Column) -> Column:
    """One bucket per word: of its ending and the next word's."""
    endings = F.transform(tokens, lambda word: F.xxhash64(F.right(word, F.lit(ENDING))))
    return F.transform(let(endings, lambda e: beside(e, e, 1)),
                       lambda pair: pair.bitwiseAND(BUCKETS - 1).cast("int"))


def log_ratios(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """One row with one array: each bucket's log ratio of trusted to corpus probability.

    Counts cover every document. Without trusted documents every ratio is 0. Only documents
    that may be trusted are joined to the trusted ids, with two bytes per word and no text."""
    maybe = F.coalesce(sieve(trusted.select("doc_id"))(F.col("doc_id")), F.lit(False))
    buckets = _buckets(words(F.col("text"))).cast("array<smallint>").alias("buckets")
    marked = (docs.where(maybe).select("doc_id", buckets)
              .join(trusted.select("doc_id", F.lit(1).alias("good")), "doc_id", "left").select("good", "buckets")
              .unionByName(docs.where(~maybe).select(F.lit(None).cast("int").alias("good"), buckets)))
    counts = store(marked.select("good", F.explode("buckets").alias("bucket")).groupBy("bucket")
                   .agg(F.count("*").alias("corpus"), F.count("good").alias("good")),
                   "ngram-counts")
    every = docs.sparkSession.range(BUCKETS).select(F.col("id").cast("int").alias("bucket"))
    summed = (every.join(counts, "bucket", "left").na.fill(0)
              .agg(F.array_sort(F.collect_list(F.struct("bucket", "corpus", "good"))).alias("all"),
                   F.sum("corpus").alias("corpus"), F.sum("good").alias("good")))
    scale = F.col("good") / F.greatest(F.col("corpus"), F.lit(1))
    return summed.select(F.transform("all", lambda b: F.log(
        (b["good"] + SMOOTHING) / (b["corpus"] * scale + SMOOTHING))).alias("ratios"))


def _mean_ratio(tokens: Column, ratios: Column) -> Column:
    total = F.aggregate(_buckets(tokens), F.lit(0.0), lambda sum_, b: sum_ + F.get(ratios, b))
    return total / (F.size(tokens) + PRIOR_GRAMS)


def _window_hashes(tokens: Column) -> Column:
    """A hash of every run of five words, built from those of one, two and four words."""
    whole = F.greatest(F.size(tokens) - WINDOW + 1, F.lit(0))
    return let(F.transform(tokens, lambda w: F.xxhash64(w)), lambda one: let(
        beside(one, one, 1), lambda two: let(
            beside(two, two, 2), lambda four: F.slice(beside(four, one, WINDOW - 1), 1, whole))))


def _repeated_words(tokens: Column) -> Column:
    """Words inside a window of five whose words occur again in the text."""
    def covered(hashes: Column) -> Column:
        ordered = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        twice = let(ordered, lambda o: F.filter(o, lambda x, i: (
            F.coalesce(F.get(o, i - 1)["h"] == x["h"], F.lit(False))
            | F.coalesce(F.get(o, i + 1)["h"] == x["h"], F.lit(False)))))
        starts = F.sort_array(F.transform(twice, lambda x: x["i"]))
        # each window adds the words that the one before it does not hold
        return F.aggregate(starts, F.struct(F.lit(0).alias("n"), F.lit(-WINDOW).alias("end")),
                           lambda a, s: F.struct(
                               (a["n"] + F.least(s - a["end"], F.lit(WINDOW))).alias("n"),
                               s.alias("end")), lambda a: a["n"])

    return let(_window_hashes(tokens), lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0))
               .otherwise(covered(h)))


def verdict(text: Column, ratios: Column) -> Column:
    """A struct with the counts, the rules' decision, the score and the final decision."""
    body = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(body, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))

    def fields(tokens: Column) -> Column:
        counted = F.struct(
            F.size(tokens).cast("bigint").alias("n_words"),
            F.length(F.array_join(tokens, "")).cast("bigint").alias("word_chars"),
            F.regexp_count(body, F.lit(r"[#*$%&|<>]")).cast("bigint").alias("n_symbols"),
            let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("bigint")
            .alias("n_dup_lines"),
            _repeated_words(tokens).cast("bigint").alias("n_repeat_words"),
            _mean_ratio(tokens, ratios).alias("mean_log_ratio"))
        return let(counted, decided)

    def decided(c: Column) -> Column:
        failed = ((c["n_words"] < MIN_WORDS)
                  | (100 * c["n_repeat_words"] > MAX_REPEATED_PERCENT * c["n_words"]))
        kept = ~failed & (F.coalesce(c["mean_log_ratio"], F.lit(0.0)) >= THRESHOLD)
        names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
        return F.struct(*[c[n].alias(n) for n in names], failed.alias("base_failed"),
                        kept.alias("kept"), c["mean_log_ratio"].alias("mean_log_ratio"))

    return let(words(text), fields)


def judge(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, the counts, ``base_failed``, ``kept`` and the score.

    A null text counts as empty and is rejected; repeated rows are judged alike; an empty
    table gives an empty result."""
    return (docs.select("doc_id", "text", log_ratios(docs, trusted).scalar().alias("__ratios"))
            .select("doc_id", verdict(F.col("text"), F.col("__ratios")).alias("__v"))
            .select("doc_id", "__v.*"))


def keep_good(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """The documents that pass, with all their columns."""
    return (docs.withColumn("__ratios", log_ratios(docs, trusted).scalar())
            .where(verdict(F.col("text"), F.col("__ratios"))["kept"]).drop("__ratios"))
