"""Review text annotation as Spark jobs over keyed tables.

Tables (indexes start at 0):

* documents  -- ``doc_id, text``: one per review, its current text.
* sentences  -- ``doc_id, sent_idx, sentence``.
* sentence tokens -- ``doc_id, sent_idx, tokens`` (array), the unit the taggers read.
* tokens     -- ``doc_id, sent_idx, tok_idx, token`` plus any annotation column.

Documents are dealt out by ``doc_id`` into partitions of a bounded amount of
text; sentences and tokens are generated inside those partitions, and within a
query every later per-document or per-sentence step (windows, groupings, joins
on the document key) reuses that partitioning instead of shuffling again.  Token
rows take many times the room of their text, so it is this bound that lets each
task sort them in memory, however many reviews there are.

Models are tables: the sentiment weights, the part-of-speech lookups and the
gazetteer are built by Spark and, when a job fits them, written once to the
shared checkpoint folder and read back, so Spark knows their size when it
decides whether to broadcast them.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quillgrid.functions.text import (
    LETTERS_ONLY,
    NEGATION_PREFIX,
    NEGATION_STOPS,
    NEGATION_WORDS,
    NON_LETTERS,
    SENTENCE_PATTERN,
    TOKEN_PATTERN,
    last_chars,
    sentence_array,
    token_array,
)
from quillgrid.operators.latest import latest_by_key
from quillgrid.operators.materialize import materialize
from quillgrid.session import scratch_path
from quillgrid.sources.tables import read_table

TOKEN_KEY = ["doc_id", "sent_idx", "tok_idx"]

#: Bytes of text, and token rows, that one task works on.
PARTITION_BYTES = 4 << 20
PARTITION_TOKENS = 1 << 20


def _empty_strings() -> F.Column:
    return F.array().cast("array<string>")


# ------------------------------------------------------------------ splitting

def text_documents(reviews: DataFrame) -> DataFrame:
    """One document per review_id: the text of its latest delivered version, unchanged."""
    latest = latest_by_key(reviews.select("review_id", "loaded_at", "text"), "review_id", "loaded_at")
    return latest.select(F.col("review_id").alias("doc_id"), "text")


def deal_out(rows: DataFrame, n: int) -> DataFrame:
    """``rows`` in at least ``n`` partitions by ``doc_id``, and no fewer than can run at once."""
    return rows.repartition(max(n, rows.sparkSession.sparkContext.defaultParallelism), "doc_id")


def deal_out_tokens(tokens: DataFrame) -> DataFrame:
    """Token rows by document, in partitions that can be sorted in memory."""
    return deal_out(tokens, tokens.count() // PARTITION_TOKENS + 1)


def split_sentences(docs: DataFrame, pattern: str = SENTENCE_PATTERN) -> DataFrame:
    """``doc_id, sent_idx, sentence`` for every non-blank sentence."""
    return docs.select("doc_id", F.posexplode(sentence_array("text", pattern)).alias("sent_idx", "sentence"))


def sentence_tokens(sentences: DataFrame, pattern: str = TOKEN_PATTERN) -> DataFrame:
    """``doc_id, sent_idx, tokens``: one token array per sentence."""
    return sentences.select("doc_id", "sent_idx", token_array("sentence", pattern).alias("tokens"))


def explode_tokens(sent_tokens: DataFrame) -> DataFrame:
    """``doc_id, sent_idx, tok_idx, token`` from sentence token arrays."""
    return sent_tokens.select("doc_id", "sent_idx", F.posexplode("tokens").alias("tok_idx", "token"))


def tokenize(docs: DataFrame) -> DataFrame:
    """Documents straight to token rows."""
    return explode_tokens(sentence_tokens(split_sentences(docs)))


def dealt_tokens(docs: DataFrame) -> DataFrame:
    """Token rows of some of the documents, which are written first to know their amount of text."""
    docs = materialize(docs, "chosen_documents")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return tokenize(deal_out(docs, size // PARTITION_BYTES + 1))


def token_frequency(tokens: DataFrame) -> DataFrame:
    """Occurrences of each lower-cased token (punctuation included)."""
    return tokens.groupBy(F.lower("token").alias("word")).agg(F.count(F.lit(1)).alias("frequency"))


# ------------------------------------------------------------------- spelling

def _deletion_variants(word: str) -> F.Column:
    """The word itself and every string made by deleting one character."""
    return F.expr(
        f"array_union(array({word}), transform(sequence(1, length({word})), "
        f"i -> concat(substr({word}, 1, i - 1), substr({word}, i + 1))))"
    )


def spelling_corrections(words: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Best lexicon word at edit distance exactly 1 for each unknown word.

    Two words at distance 1 (one insertion, deletion or substitution) always
    share a deletion variant, so candidates come from an equi-join on
    variants -- never from pairing every word with the whole vocabulary --
    and are then verified with ``levenshtein``.  Words more than one letter
    longer than the longest lexicon word have no candidate and are left out.  The highest frequency wins,
    ties to the smallest word.  ``words`` has one column ``word``.
    """
    longest = lexicon.agg(F.coalesce(F.max(F.length("word")), F.lit(0))).scalar()
    short = words.select("word").where(F.length("word") <= longest + 1)
    unknown = short.distinct().join(lexicon.select("word"), "word", "left_anti")
    u = unknown.select("word", F.explode(_deletion_variants("word")).alias("variant"))
    v = lexicon.select(F.col("word").alias("candidate"), "frequency",
                       F.explode(_deletion_variants("word")).alias("variant"))
    pairs = u.join(v, "variant").where(F.levenshtein("word", "candidate") == F.lit(1))
    best = pairs.groupBy("word").agg(F.min(F.struct((-F.col("frequency")).alias("f"), "candidate")).alias("best"))
    return best.select("word", F.col("best.candidate").alias("correction")).distinct()


def correct_spelling(tokens: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Add ``corrected``: letter-only tokens unknown to the lexicon get their best correction.

    The corrections are written first and then sent to the tokens, which else
    would all be shuffled by word, the frequent ones into one task each.  There
    are only as many as there are different misspellings of lexicon words.
    """
    checked = tokens.where(F.col("token").rlike(LETTERS_ONLY)).select(F.lower("token").alias("word"))
    corrections = materialize(spelling_corrections(checked, lexicon), "spelling_corrections")
    keyed = tokens.withColumn("_lower", F.when(F.col("token").rlike(LETTERS_ONLY), F.lower("token")))
    joined = keyed.join(F.broadcast(corrections), keyed["_lower"] == corrections["word"], "left")
    return joined.select(*tokens.columns, F.coalesce("correction", "token").alias("corrected"))


def normalize_tokens(corrected: DataFrame, column: str = "corrected") -> DataFrame:
    """Strip every non-letter; drop tokens left empty.  Indexes keep their gaps."""
    normalized = F.regexp_replace(F.col(column), NON_LETTERS, "")
    return corrected.select(*TOKEN_KEY, normalized.alias("normalized")).where(F.col("normalized") != F.lit(""))


# ------------------------------------------------------------------- vectors

def embed_tokens(tokens: DataFrame, vectors: DataFrame) -> DataFrame:
    """Attach the vector of the lower-cased token, or zeros of the table's width."""
    width = vectors.agg(F.max(F.size("vector"))).scalar()
    zeros = F.array_repeat(F.lit(0.0).cast("float"), width)
    keyed = tokens.withColumn("_lower", F.lower("token"))
    vec = vectors.select(F.col("word").alias("_lower"), "vector")
    joined = keyed.join(vec, "_lower", "left")
    return joined.select(*tokens.columns, F.coalesce(F.col("vector"), zeros).alias("embedding"))


def train_word_vectors(sent_tokens: DataFrame, size: int = 50, window: int = 4) -> DataFrame:
    """``word, vector``: a vector for every lower-cased word of the reviews, from the company it keeps.

    Random indexing: each context word has a fixed direction of +1 and -1 given
    by its hash, and a word's vector is the sum of the directions of its
    neighbours within ``window`` tokens, each weighted by its rarity, scaled to
    length 1.  Words used alike come out close to each other.  Pairs are summed
    as counts before they meet a direction, so the work is ordinary aggregation
    and no task or driver holds the vocabulary.  A word without neighbours has a
    vector of zeros.
    """
    words = sent_tokens.select(F.transform("tokens", F.lower).alias("words")).where(F.size("words") > 0)
    placed = words.select("words", F.posexplode("words").alias("at", "word"))
    first = F.greatest(F.col("at") - window, F.lit(0))
    before = F.slice("words", first + 1, F.col("at") - first)
    near = placed.select("word", F.explode_outer(F.concat(before, F.slice("words", F.col("at") + 2, window))).alias("context"))
    pairs = near.groupBy("word", "context").agg(F.count(F.lit(1)).alias("n"))
    frequency = materialize(placed.groupBy(F.col("word").alias("context")).agg(F.count(F.lit(1)).alias("frequency")), "context_frequency")
    weighted = pairs.join(frequency, "context", "left").withColumn("weight", F.col("n") / F.col("frequency"))
    bits = [F.getbit(F.xxhash64("context", F.lit(k // 64)), F.lit(k % 64)) for k in range(size)]
    sums = weighted.groupBy("word").agg(
        F.array(*[F.coalesce(F.sum(F.col("weight") * (2 * bit - 1)), F.lit(0.0)) for bit in bits]).alias("sums"))
    length = F.sqrt(F.aggregate("sums", F.lit(0.0), lambda total, v: total + v * v))
    return sums.withColumn("length", length).select(
        "word", F.transform("sums", lambda v: F.when(F.col("length") > 0, v / F.col("length")).otherwise(0.0).cast("float")).alias("vector"))


# ------------------------------------------------------------------ sentiment

def _negation_marked(tokens: DataFrame, key: list[str]) -> DataFrame:
    """Lower-cased tokens with the 'not_' prefix applied within each ``key`` group.

    After not / no / never, later tokens take the prefix until one of
    . , ; : ! ?  -- and each further negation word toggles it.  Computed with
    running counts over one ordered window: the number of negation words
    since the last stop token decides the prefix.
    """
    w = Window.partitionBy(*key).orderBy("sent_idx", "tok_idx").rowsBetween(Window.unboundedPreceding, 0)
    low = F.lower("token")
    is_neg = low.isin(*NEGATION_WORDS).cast("int")
    is_stop = low.isin(*NEGATION_STOPS)
    step1 = tokens.select(*key, "sent_idx", "tok_idx", low.alias("low"), is_neg.alias("is_neg"),
                          is_stop.alias("is_stop")).withColumn("neg_upto", F.sum("is_neg").over(w))
    step2 = step1.withColumn(
        "neg_base", F.coalesce(F.last(F.when(F.col("is_stop"), F.col("neg_upto")), ignorenulls=True).over(w), F.lit(0))
    )
    open_negations = F.col("neg_upto") - F.col("is_neg") - F.col("neg_base")
    feature = F.when(~F.col("is_stop") & (F.pmod(open_negations, F.lit(2)) == 1),
                     F.concat(F.lit(NEGATION_PREFIX), F.col("low"))).otherwise(F.col("low"))
    return step2.select(*key, feature.alias("feature"))


def document_features(tokens: DataFrame) -> DataFrame:
    """Distinct sentiment features per document: ``doc_id, feature``."""
    return _negation_marked(tokens, ["doc_id"]).distinct()


def fit_sentiment(features: DataFrame, labels: DataFrame) -> DataFrame:
    """Naive Bayes feature weights from hand labels (one example per label row).

    ``weight = ln((n_pos+1)/(T_pos+V)) - ln((n_neg+1)/(T_neg+V))``, where
    n_c(f) counts class-c examples holding f, T_c sums n_c over features and
    V counts distinct training features.  The per-feature counts are written
    once; the three totals are then read from that small table.
    """
    examples = labels.select(F.col("review_id").alias("doc_id"), "label")
    counts = materialize(examples.join(features, "doc_id").groupBy("feature").agg(
        F.count_if(F.col("label") == "positive").alias("n_pos"),
        F.count_if(F.col("label") == "negative").alias("n_neg"),
    ), "sentiment_counts")
    t_pos = counts.agg(F.coalesce(F.sum("n_pos"), F.lit(0)).cast("double")).scalar()
    t_neg = counts.agg(F.coalesce(F.sum("n_neg"), F.lit(0)).cast("double")).scalar()
    v = counts.agg(F.count(F.lit(1)).cast("double")).scalar()
    weight = F.log((F.col("n_pos") + 1) / (t_pos + v)) - F.log((F.col("n_neg") + 1) / (t_neg + v))
    return counts.select("feature", "n_pos", "n_neg", weight.alias("weight"))


def score_features(features: DataFrame, weights: DataFrame, key: list[str]) -> DataFrame:
    """Sum of known feature weights per key, rounded to 6 decimals, as a label."""
    summed = features.join(weights.select("feature", "weight"), "feature").groupBy(*key).agg(
        F.round(F.sum("weight"), 6).alias("s"))
    label = F.when(F.col("s") > 0, "positive").when(F.col("s") < 0, "negative").otherwise("na")
    return summed.select(*key, label.alias("sentiment"))


def classify_sentiment(docs: DataFrame, features: DataFrame, weights: DataFrame) -> DataFrame:
    """``doc_id, sentiment`` for every document; no known feature gives 'na'."""
    scored = score_features(features, weights, ["doc_id"])
    return docs.select("doc_id").join(scored, "doc_id", "left").select(
        "doc_id", F.coalesce("sentiment", F.lit("na")).alias("sentiment"))


def classify_sentences(tokens: DataFrame, sentences: DataFrame, weights: DataFrame) -> DataFrame:
    """Sentence-level sentiment with document-trained weights: ``doc_id, sent_idx, sentence, sentiment``."""
    feats = _negation_marked(tokens, ["doc_id", "sent_idx"]).distinct()
    scored = score_features(feats, weights, ["doc_id", "sent_idx"])
    return sentences.join(scored, ["doc_id", "sent_idx"], "left").select(
        "doc_id", "sent_idx", "sentence", F.coalesce("sentiment", F.lit("na")).alias("sentiment"))


# --------------------------------------------------------- part of speech

def pos_contexts(tagged: DataFrame, prev_col: str = "prev") -> DataFrame:
    """The three lookup contexts of each token: (prev, token) pair, word, 3-char suffix."""
    return tagged.select(
        "*",
        F.concat(F.col(prev_col), F.lit("\t"), F.col("token")).alias("ctx_pair"),
        F.col("token").alias("ctx_word"),
        last_chars("token", 3).alias("ctx_suffix"),
    )


def _with_previous(df: DataFrame, sentence_key: list[str]) -> DataFrame:
    w = Window.partitionBy(*sentence_key).orderBy("tok_idx")
    return df.withColumn("prev", F.coalesce(F.lag("token").over(w), F.lit("")))


def fit_pos(training: DataFrame) -> DataFrame:
    """Lookup tables ``kind, context, tag, n``: most frequent tag per context, ties to the smallest tag."""
    ctx = pos_contexts(_with_previous(training, ["sentence_id"]))
    stacked = ctx.select(
        F.explode(F.array(
            F.struct(F.lit("pair").alias("kind"), F.col("ctx_pair").alias("context")),
            F.struct(F.lit("word").alias("kind"), F.col("ctx_word").alias("context")),
            F.struct(F.lit("suffix").alias("kind"), F.col("ctx_suffix").alias("context")),
        )).alias("c"),
        "pos",
    ).select("c.kind", "c.context", "pos")
    per_tag = stacked.groupBy("kind", "context", "pos").agg(F.count(F.lit(1)).alias("c"))
    best = per_tag.groupBy("kind", "context").agg(
        F.min(F.struct((-F.col("c")).alias("neg_c"), F.col("pos").alias("tag"))).alias("best"),
        F.sum("c").alias("n"),
    )
    return best.select("kind", "context", F.col("best.tag").alias("tag"), "n")


def tag_pos(sent_tokens: DataFrame, lookup: DataFrame) -> DataFrame:
    """``doc_id, sent_idx, tok_idx, token, pos``: pair, then word, then suffix lookup, else NN.

    The previous token is read from the sentence's own token array, so no
    window or shuffle is needed to find it.
    """
    rows = sent_tokens.where(F.size("tokens") > 0).select(
        "doc_id", "sent_idx",
        F.posexplode(F.arrays_zip(
            F.col("tokens").alias("token"),
            F.concat(F.array(F.lit("")), F.slice("tokens", 1, F.greatest(F.size("tokens") - 1, F.lit(0)))).alias("prev"),
        )).alias("tok_idx", "t"),
    ).select("doc_id", "sent_idx", "tok_idx", F.col("t.token").alias("token"), F.col("t.prev").alias("prev"))
    return apply_pos_lookup(rows, lookup).select(*TOKEN_KEY, "token", "pos")


def apply_pos_lookup(rows: DataFrame, lookup: DataFrame) -> DataFrame:
    """Tag rows holding ``token`` and ``prev`` with the lookup tables."""
    ctx = pos_contexts(rows)
    out = ctx
    for kind in ("pair", "word", "suffix"):
        part = lookup.where(F.col("kind") == kind).select(
            F.col("context").alias(f"ctx_{kind}"), F.col("tag").alias(f"tag_{kind}"))
        out = out.join(part, f"ctx_{kind}", "left")
    pos = F.coalesce("tag_pair", "tag_word", "tag_suffix", F.lit("NN"))
    return out.select(*rows.columns, pos.alias("pos"))


# ------------------------------------------------------------ named entities

def gazetteer_phrases(gazetteer: DataFrame, pattern: str = TOKEN_PATTERN) -> DataFrame:
    """Phrases split into tokens by the text rule: ``key`` (tokens joined by spaces), ``first``, ``n``, ``entity_type``.

    A phrase listed with several types keeps the first in code point order.
    """
    toks = gazetteer.select(token_array("phrase", pattern).alias("toks"), "entity_type").where(F.size("toks") > 0)
    return toks.groupBy(F.array_join("toks", " ").alias("key")).agg(
        F.first(F.element_at("toks", 1)).alias("first"),
        F.max(F.size("toks")).alias("n"),
        F.min("entity_type").alias("entity_type"))


def tag_entities(sent_tokens: DataFrame, gazetteer: DataFrame, pattern: str = TOKEN_PATTERN) -> DataFrame:
    """B-/I-/O tags by longest gazetteer match, scanning each sentence left to right.

    Each token position is joined to the phrases starting with that token
    (the phrase table is small and broadcast by its size); the join condition
    also confirms the following tokens against the sentence array.  A left
    join keeps one row per sentence (position 0) besides the hits, so the
    per-sentence grouping sees every sentence but only a few rows each; it
    needs no shuffle because sentence tokens are partitioned by document.
    Only the row of position 0 brings the tokens along.
    The scan takes matches in (start, longest first) order and keeps those
    not overlapping an accepted one; the tag array is then put together from
    the accepted matches and the gaps between them, and exploded with the
    tokens.  No join back to the tokens.
    """
    phrases = gazetteer_phrases(gazetteer, pattern)
    positioned = sent_tokens.select(
        "doc_id", "sent_idx", "tokens", F.posexplode("tokens").alias("start", "first"))
    confirmed = (positioned["first"] == phrases["first"]) & (
        F.array_join(F.slice(positioned["tokens"], positioned["start"] + 1, phrases["n"]), " ") == phrases["key"])
    hits = positioned.join(phrases, confirmed, "left").where(phrases["key"].isNotNull() | (positioned["start"] == 0))
    match = F.when(phrases["key"].isNotNull(),
                   F.struct(positioned["start"].alias("start"), (-phrases["n"]).alias("neg_n"),
                            phrases["n"].alias("n"), phrases["entity_type"].alias("t")))
    per_sentence = hits.groupBy(positioned["doc_id"], positioned["sent_idx"]).agg(
        F.first(F.when(positioned["start"] == 0, positioned["tokens"]), ignorenulls=True).alias("tokens"),
        F.array_sort(F.collect_list(match)).alias("ms"),
    )
    accepted = F.aggregate(
        "ms",
        F.struct(F.lit(0).alias("next"), F.filter("ms", lambda x: F.lit(False)).alias("acc")),
        lambda st, m: F.when(
            m["start"] >= st["next"],
            F.struct((m["start"] + m["n"]).alias("next"), F.concat(st["acc"], F.array(m)).alias("acc")),
        ).otherwise(st),
        lambda st: st["acc"],
    )
    with_acc = per_sentence.select("doc_id", "sent_idx", "tokens", accepted.alias("acc"))
    def stop(m: F.Column) -> F.Column:
        return F.coalesce(m["start"] + m["n"], F.lit(0))

    def gap_and_match(m: F.Column, i: F.Column) -> F.Column:
        return F.concat(F.array_repeat(F.lit("O"), m["start"] - stop(F.get("acc", i - 1))), F.array(F.concat(F.lit("B-"), m["t"])),
                        F.array_repeat(F.concat(F.lit("I-"), m["t"]), m["n"] - 1))

    rest = F.array_repeat(F.lit("O"), F.size("tokens") - stop(F.get("acc", F.size("acc") - 1)))
    tags = F.concat(F.flatten(F.transform("acc", gap_and_match)), rest)
    zipped = with_acc.select("doc_id", "sent_idx", F.arrays_zip(F.col("tokens").alias("token"), tags.alias("ner")).alias("z"))
    return zipped.select("doc_id", "sent_idx", F.posexplode("z").alias("tok_idx", "t")).select(
        *TOKEN_KEY, F.col("t.token").alias("token"), F.col("t.ner").alias("ner"))


def chunk_entities(tagged: DataFrame) -> DataFrame:
    """Merge runs of tagged tokens into ``doc_id, sent_idx, start_tok, entity, entity_type``.

    A chunk is a run of consecutive non-O tokens of one type; a B- tag or a
    change of type starts a new one, and chunks never cross sentences.
    """
    w = Window.partitionBy("doc_id", "sent_idx").orderBy("tok_idx")
    typ = F.regexp_replace("ner", r"^[BI]-", "")
    # Only tagged tokens can be in a chunk; adjacency is checked on tok_idx,
    # so dropping the 'O' tokens first leaves the windows far fewer rows.
    marked = tagged.where(F.col("ner") != "O").select(*TOKEN_KEY, "token", "ner", typ.alias("typ")).withColumns({
        "prev_typ": F.lag("typ").over(w),
        "prev_idx": F.lag("tok_idx").over(w),
    })
    starts = (F.col("typ").isNotNull() & (
        F.col("ner").startswith("B-") | F.col("prev_typ").isNull() | (F.col("prev_typ") != F.col("typ"))
        | (F.col("prev_idx") != F.col("tok_idx") - 1)
    )).cast("int")
    numbered = marked.withColumn("chunk", F.sum(starts).over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return (
        numbered.groupBy("doc_id", "sent_idx", "chunk")
        .agg(
            F.min("tok_idx").alias("start_tok"),
            F.array_sort(F.collect_list(F.struct("tok_idx", "token"))).alias("toks"),
            F.first("typ").alias("entity_type"),
        )
        .select("doc_id", "sent_idx", "start_tok",
                F.array_join(F.transform("toks", lambda x: x["token"]), " ").alias("entity"), "entity_type")
    )


# ------------------------------------------------------------------ annotate

def ordered_list(df: DataFrame, order: list[str], value: str, alias: str) -> DataFrame:
    """The values of each document as one array in the given order."""
    return df.groupBy("doc_id").agg(
        F.transform(F.array_sort(F.collect_list(F.struct(*order, value))), lambda x: x[value]).alias(alias))


def annotate(docs: DataFrame, sentiment: DataFrame, chunks: DataFrame | None, pos: DataFrame | None) -> DataFrame:
    """``doc_id, sentiment_result, entities_result, pos_result``: one row per document.

    A layer passed as ``None`` is left empty, for analyses that never read it.
    """
    out = docs.select("doc_id").join(sentiment, "doc_id", "left")
    if chunks is not None:
        out = out.join(ordered_list(chunks, ["sent_idx", "start_tok"], "entity", "entities_result"), "doc_id", "left")
    else:
        out = out.withColumn("entities_result", F.lit(None).cast("array<string>"))
    if pos is not None:
        out = out.join(ordered_list(pos, ["sent_idx", "tok_idx"], "pos", "pos_result"), "doc_id", "left")
    else:
        out = out.withColumn("pos_result", F.lit(None).cast("array<string>"))
    return (
        out
        .select(
            "doc_id",
            F.array(F.coalesce("sentiment", F.lit("na"))).alias("sentiment_result"),
            F.coalesce("entities_result", _empty_strings()).alias("entities_result"),
            F.coalesce("pos_result", _empty_strings()).alias("pos_result"),
        )
    )


def annotate_documents(docs: DataFrame, weights: DataFrame, pos_lookup: DataFrame | None = None, gazetteer: DataFrame | None = None) -> DataFrame:
    """The annotated table of ``docs(doc_id, text)`` by the given models; a layer without a model stays empty.

    Texts are split once.  Their tokens are written, and dealt out by document only
    once for all layers.
    """
    tokens = F.transform(sentence_array("text"), lambda sentence: token_array(sentence))
    split = materialize(docs.select("doc_id", tokens.alias("sentences"), F.octet_length("text").alias("size")), "document_tokens")
    size = split.agg(F.sum("size")).first()[0] or 0
    split = deal_out(split.drop("size"), size // PARTITION_BYTES + 1)
    sent_tokens = split.select("doc_id", F.posexplode("sentences").alias("sent_idx", "tokens"))
    sentiment = classify_sentiment(split, document_features(explode_tokens(sent_tokens)), weights)
    chunks = None if gazetteer is None else chunk_entities(tag_entities(sent_tokens, gazetteer))
    return annotate(split, sentiment, chunks, None if pos_lookup is None else tag_pos(sent_tokens, pos_lookup))


class TextPipeline:
    """The whole annotation of the reviews in ``base_dir``: documents, tokens, models and annotations.

    Attributes are lazy DataFrames over the files as they are when an action
    runs; nothing stays cached between queries.  The two models are tables.
    Pass the stored ones (see :func:`store_sentiment_weights` and
    :func:`store_pos_lookup`) to score without fitting; otherwise each is
    fitted when first needed and written once for this pipeline.
    """

    def __init__(self, spark: SparkSession, base_dir: str, weights: DataFrame | None = None, pos_lookup: DataFrame | None = None):
        self.spark = spark
        self.base_dir = base_dir
        self.reviews = read_table(spark, base_dir, "book_reviews")
        self._weights = weights
        self._pos_lookup = pos_lookup

    @cached_property
    def docs(self) -> DataFrame:
        return text_documents(self.reviews)

    @cached_property
    def sentences(self) -> DataFrame:
        """Sentences of documents that are dealt out by their amount of text."""
        size = self.reviews.agg(F.sum(F.octet_length("text"))).first()[0] or 0
        return split_sentences(deal_out(self.docs, size // PARTITION_BYTES + 1))

    @cached_property
    def sent_tokens(self) -> DataFrame:
        return sentence_tokens(self.sentences)

    @cached_property
    def tokens(self) -> DataFrame:
        return explode_tokens(self.sent_tokens)

    @cached_property
    def features(self) -> DataFrame:
        return document_features(self.tokens)

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.base_dir, name)

    def fit_weights(self, labels: DataFrame) -> DataFrame:
        """Sentiment weights from ``labels``; only the labelled reviews are split into tokens."""
        labelled = self.reviews.join(labels.select("review_id"), "review_id", "left_semi")
        return fit_sentiment(document_features(dealt_tokens(text_documents(labelled))), labels)

    @property
    def weights(self) -> DataFrame:
        if self._weights is None:
            self._weights = materialize(self.fit_weights(self.table("sentiment_labels")), "sentiment_weights")
        return self._weights

    @property
    def pos_lookup(self) -> DataFrame:
        if self._pos_lookup is None:
            self._pos_lookup = materialize(fit_pos(self.table("pos_training")), "pos_lookup")
        return self._pos_lookup

    def sentiment(self) -> DataFrame:
        return classify_sentiment(self.docs, self.features, self.weights)

    def pos(self) -> DataFrame:
        return tag_pos(self.sent_tokens, self.pos_lookup)

    def ner(self) -> DataFrame:
        return tag_entities(self.sent_tokens, self.table("entity_gazetteer"))

    def chunks(self) -> DataFrame:
        return chunk_entities(self.ner())

    def annotated(self, entities: bool = True, pos: bool = True) -> DataFrame:
        """The annotated table; an analysis may skip a layer it does not read."""
        return annotate_documents(self.docs, self.weights, self.pos_lookup if pos else None, self.table("entity_gazetteer") if entities else None)


def _stored(table: DataFrame, path: str) -> DataFrame:
    table.write.mode("overwrite").parquet(path)
    return table.sparkSession.read.parquet(path)


def store_sentiment_weights(spark: SparkSession, input_dir: str, path: str) -> DataFrame:
    """Fit the sentiment model on all hand labels and write its weights to ``path``."""
    pipe = TextPipeline(spark, input_dir)
    return _stored(pipe.fit_weights(pipe.table("sentiment_labels")), path)


def store_pos_lookup(spark: SparkSession, input_dir: str, path: str) -> DataFrame:
    """Fit the part-of-speech tagger on all tagged sentences and write its lookup to ``path``."""
    return _stored(fit_pos(read_table(spark, input_dir, "pos_training")), path)


def annotate_reviews(spark: SparkSession, input_dir: str, path: str, weights: DataFrame | None = None,
                     pos_lookup: DataFrame | None = None) -> DataFrame:
    """Write the annotated table to ``path``, where all analyses can read it."""
    return _stored(TextPipeline(spark, input_dir, weights, pos_lookup).annotated(), path)


# ----------------------------------------------------------- model evaluation

def sentiment_model_evaluation(pipe: TextPipeline, holdout_mod: int = 4) -> DataFrame:
    """Accuracy on labels with ``review_id % holdout_mod = 0``, trained on the rest."""
    labels = pipe.table("sentiment_labels")
    train = labels.where(F.col("review_id") % holdout_mod != 0)
    test = labels.where(F.col("review_id") % holdout_mod == 0)
    tested = text_documents(pipe.reviews.join(test.select("review_id"), "review_id", "left_semi"))
    predicted = classify_sentiment(tested, document_features(dealt_tokens(tested)), pipe.fit_weights(train))
    scored = test.join(predicted, test["review_id"] == predicted["doc_id"], "left")
    return scored.agg(
        F.count(F.lit(1)).alias("n_test"),
        F.count_if(F.col("sentiment") == F.col("label")).alias("n_correct"),
    ).select("n_test", "n_correct", (F.col("n_correct") / F.col("n_test")).alias("accuracy"))


def pos_model_evaluation(training: DataFrame, holdout_mod: int = 10) -> DataFrame:
    """Token accuracy on sentences with ``sentence_id % holdout_mod = 0``, trained on the rest."""
    train = training.where(F.col("sentence_id") % holdout_mod != 0)
    test = _with_previous(training.where(F.col("sentence_id") % holdout_mod == 0), ["sentence_id"])
    lookup = fit_pos(train)
    tagged = apply_pos_lookup(test.select("sentence_id", "tok_idx", "token", "prev",
                                          F.col("pos").alias("gold")), lookup)
    return tagged.agg(
        F.count(F.lit(1)).alias("n_tokens"),
        F.count_if(F.col("pos") == F.col("gold")).alias("n_correct"),
    ).select("n_tokens", "n_correct", (F.col("n_correct") / F.col("n_tokens")).alias("accuracy"))


# ----------------------------------------------------- entry points on tables

def text_documents_from_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    return TextPipeline(spark, base_dir).docs


def text_sentences_from_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    return TextPipeline(spark, base_dir).sentences


def text_tokens_from_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    return TextPipeline(spark, base_dir).tokens


def token_frequency_from_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    return token_frequency(TextPipeline(spark, base_dir).tokens)


def text_spell_correct_from_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    pipe = TextPipeline(spark, base_dir)
    return correct_spelling(pipe.tokens, pipe.table("lexicon"))


def text_normalize_from_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    pipe = TextPipeline(spark, base_dir)
    return normalize_tokens(correct_spelling(pipe.tokens, pipe.table("lexicon")))


def text_embed_from_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    pipe = TextPipeline(spark, base_dir)
    return embed_tokens(pipe.tokens, pipe.table("word_vectors"))


def train_word_vectors_from_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    return train_word_vectors(TextPipeline(spark, base_dir).sent_tokens)


def text_sentiment_from_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    return TextPipeline(spark, base_dir).sentiment()


def sentiment_feature_weights_from_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    return store_sentiment_weights(spark, base_dir, scratch_path(spark, "sentiment_weights"))


def sentiment_model_evaluation_from_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    return sentiment_model_evaluation(TextPipeline(spark, base_dir))


def text_sentence_sentiment_from_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    pipe = TextPipeline(spark, base_dir)
    return classify_sentences(pipe.tokens, pipe.sentences, pipe.weights)


def text_pos_from_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    return TextPipeline(spark, base_dir).pos()


def pos_tag_lookup_from_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    return store_pos_lookup(spark, base_dir, scratch_path(spark, "pos_lookup"))


def pos_model_evaluation_from_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    return pos_model_evaluation(read_table(spark, base_dir, "pos_training"))


def text_ner_gazetteer_from_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    return TextPipeline(spark, base_dir).ner()


def text_entity_chunks_from_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    return TextPipeline(spark, base_dir).chunks()


def annotate_reviews_from_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    return annotate_reviews(spark, base_dir, scratch_path(spark, "annotated_reviews"))
