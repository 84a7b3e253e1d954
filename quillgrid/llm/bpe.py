"""Turn texts into token ids of a byte-pair vocabulary, and back.

Spark counts all words of the collection.  The most frequent ones are encoded
once and compiled into an automaton (see :mod:`quillgrid.llm.lexicon`), a file
that every executor gets and its processes map into memory.  All other words are
merged pair by pair where they occur, so results do not depend on which words the
automaton holds.

The vocabulary is a ``tokenizers`` JSON file with byte-pair merges whose tokens
never span white space, and without a decoder, so that decoding joins tokens by
spaces.  Other files are refused.

Defined results for odd rows: null and empty texts have no ids and decode to an
empty text; repeated rows are encoded each on their own; very long texts are
worked on in parts, cut at white space.
"""

from __future__ import annotations

import heapq
import io
import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from quillgrid.llm.lexicon import Lexicon, build_lexicon
from quillgrid.llm.words import SPACED, pieces, slices
from quillgrid.session import write_file

#: Most words in the automaton, and the length in bytes of the longest; together they bound the file's size.
FREQUENT_WORDS = 100_000
LONGEST_WORD = 40
#: Longest word part, in letters, that is merged together with others
LONGEST_PART = 40
#: Unseen words that are merged together, and bytes of text that are encoded in one go; they bound a task's memory.
WORDS_TOGETHER = 1 << 13
SLICE_BYTES = 1 << 20
#: Tokens that are decoded in one go
DECODED_TOKENS = 1 << 19

#: Words end at white space; upper and lower case differ, as special tokens tell them apart.
CASED = SPACED.copy()
CASED[ord("A"):ord("Z") + 1] = np.random.default_rng(11).integers(1, 1 << 63, 26, dtype=np.uint64) | np.uint64(1)


class Vocabulary:
    """Merges, special tokens and text rules of a tokenizer file's content."""

    def __init__(self, content: str):
        whole = json.loads(content)
        model = whole["model"]
        if model["type"] != "BPE" or whole["decoder"] or model["dropout"] or model["byte_fallback"] or model["continuing_subword_prefix"] or model["ignore_merges"]:
            raise ValueError("the vocabulary must consist of plain byte-pair merges, without a decoder")
        self.ids = model["vocab"]
        self.ending = model["end_of_word_suffix"] or ""
        self.special = {token["content"]: token["id"] for token in whole["added_tokens"]}
        if any(token["normalized"] or token["single_word"] for token in whole["added_tokens"]):
            raise ValueError("special tokens must stand for themselves wherever they occur")
        cuts = "|".join(f"({re.escape(s)})" for s in sorted(self.special, key=len, reverse=True)) or r"(?!)"
        self.cuts, self.unusual = re.compile(cuts), re.compile(rf"{cuts}|\s")
        pairs = [merge if isinstance(merge, list) else merge.split(" ") for merge in model["merges"]]
        self.merges = {(self.ids[a], self.ids[b]): (rank, self.ids[a + b]) for rank, (a, b) in enumerate(pairs)}
        self.pairs = np.array([a * len(self.ids) + b for a, b in self.merges])
        self.order = np.argsort(self.pairs)
        self.pairs, self.joined = self.pairs[self.order], np.array([joined for _, joined in self.merges.values()])
        self.letters = np.full((2, 0x110000), -1, np.int32)  # ids of letters, inside and at the end of a word part
        for letter in filter(lambda token: len(token) == 1, self.ids):
            self.letters[:, ord(letter)] = self.ids[letter], self.ids.get(letter + self.ending, -1)
        #: Only the file's own rules for letters and word parts; it has no merges.
        self.rules = Tokenizer.from_str(json.dumps(whole | {"added_tokens": [], "truncation": None, "padding": None, "model": model | {"vocab": {}, "merges": []}}))
        if self.parts("a \n b") != self.parts("a") + self.parts("b"):
            raise ValueError("tokens of this vocabulary may span white space")

    def parts(self, text: str) -> list[str]:
        if self.rules.normalizer:
            text = self.rules.normalizer.normalize_str(text)
        return [part for part, _ in self.rules.pre_tokenizer.pre_tokenize_str(text)]

    def encode(self, word: str) -> list[int]:
        """Ids of a word without white space."""
        found = []
        for piece in filter(None, self.cuts.split(word)):
            if piece in self.special:
                found.append(self.special[piece])
            else:
                found += [i for part in self.parts(piece) for i in self.merge(part)]
        return found

    def merge(self, part: str) -> list[int]:
        """Join the pair that was learned first, the leftmost of equals, until no pair is left."""
        tokens = [self.ids[c] for c in part[:-1] if c in self.ids]
        if (end := part[-1:] + self.ending) in self.ids:
            tokens.append(self.ids[end])
        after, before = list(range(1, len(tokens) + 1)), list(range(-1, len(tokens) - 1))
        waiting = []
        for i, pair in enumerate(zip(tokens, tokens[1:])):
            if pair in self.merges:
                rank, joined = self.merges[pair]
                waiting.append((rank, i, joined))
        heapq.heapify(waiting)
        while waiting:
            _, i, new = heapq.heappop(waiting)
            j = after[i]
            if tokens[i] < 0 or j == len(tokens) or self.merges.get((tokens[i], tokens[j]), (0, -1))[1] != new:
                continue
            tokens[i], tokens[j] = new, -1
            after[i] = after[j]
            if after[i] < len(tokens):
                before[after[i]] = i
            for left, right in ((before[i], i), (i, after[i])):
                if left >= 0 and right < len(tokens) and (pair := (tokens[left], tokens[right])) in self.merges:
                    rank, joined = self.merges[pair]
                    heapq.heappush(waiting, (rank, left, joined))
        return [token for token in tokens if token >= 0]


    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """An array of ids, where in it those of each word begin, and how many they are."""
        plain = [i for i, word in enumerate(words) if not self.unusual.search(word)]
        text = " ".join([words[i] for i in plain])
        text = self.rules.normalizer.normalize_str(text) if self.rules.normalizer else text
        gaps = np.flatnonzero(np.frombuffer(text.encode("utf-32-le"), np.uint32) == ord(" "))
        parts = self.rules.pre_tokenizer.pre_tokenize_str(text) if len(gaps) == len(plain) - 1 else []
        if not parts:
            plain = []
        ids, counts = self.merge_many([part for part, _ in parts])
        ends = np.concatenate([[0], np.cumsum(counts)])
        bounds = ends[np.searchsorted([start for _, (start, _) in parts], np.concatenate([[0], gaps, [len(text)]]) if plain else [0])]
        first, counts = np.full(len(words), -1), np.zeros(len(words), np.int64)
        first[plain], counts[plain] = bounds[:-1], np.diff(bounds)
        alone = np.flatnonzero(first < 0).tolist()
        found = [self.encode(words[i]) for i in alone]
        counts[alone] = [*map(len, found)]
        first[alone] = len(ids) + np.cumsum(counts[alone]) - counts[alone]
        return np.concatenate([ids, np.array([i for more in found for i in more], np.int64)]), first, counts

    def merge_many(self, parts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """What :meth:`merge` gives for each part, one after the other, and how many ids each has.

        All parts are rows of one matrix, and each step joins one pair in every row.
        """
        sizes = np.array([*map(len, parts)], np.int64)
        letters = np.frombuffer("".join(parts).encode("utf-32-le"), np.uint32)
        at_end = np.zeros(len(letters), np.int64)
        at_end[np.cumsum(sizes) - 1] = 1
        letters = self.letters[at_end, letters]
        known = np.logical_and.reduceat(letters >= 0, np.cumsum(sizes) - sizes) if parts else np.zeros(0, bool)
        together = known & (sizes <= LONGEST_PART)
        width = max(2, int(sizes[together].max(initial=0)))
        rows = np.flatnonzero(together)
        tokens = np.full((len(rows), width), -1, np.int64)
        tokens[np.arange(width) < sizes[rows, None]] = letters[np.repeat(together, sizes)]

        none = len(self.pairs)

        def ranks(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            key = left * len(self.ids) + right
            place = np.searchsorted(self.pairs, key)
            place[place == none] = 0
            return np.where((self.pairs[place] == key) & (right >= 0), self.order[place], none)

        done = np.full((len(parts), width), -1, np.int64)
        rank = ranks(tokens[:, :-1], tokens[:, 1:])
        columns = np.arange(width - 1)
        while len(rows):
            best = rank.argmin(axis=1)
            lowest = rank[np.arange(len(rows)), best]
            live = lowest < none
            done[rows[~live]] = tokens[~live]
            rows, tokens, rank, best, lowest = rows[live], tokens[live], rank[live], best[live], lowest[live]
            row = np.arange(len(rows))
            later = columns > best[:, None]
            tokens[:, :-1] = np.where(later, tokens[:, 1:], tokens[:, :-1])
            tokens[:, -1] = -1
            tokens[row, best] = self.joined[lowest]
            rank = np.where(later, np.concatenate([rank[:, 1:], np.full((len(rows), 1), none)], axis=1), rank)
            rank[row, best] = ranks(tokens[row, best], tokens[row, best + 1])
            inside = best > 0
            rank[row[inside], best[inside] - 1] = ranks(tokens[row[inside], best[inside] - 1], tokens[row[inside], best[inside]])
        counts = (done >= 0).sum(axis=1)
        ids = done[done >= 0]
        if not together.all():
            single = {i: self.merge(parts[i]) for i in np.flatnonzero(~together).tolist()}
            ends = np.cumsum(counts)
            ids = np.concatenate([np.array(single[i], np.int64) if i in single else ids[ends[i] - counts[i]:ends[i]] for i in range(len(parts))])
            counts[[*single]] = [*map(len, single.values())]
        return ids, counts


def token_names(content: str) -> list[str]:
    """Token strings by id, from a tokenizer file's content."""
    whole = json.loads(content)
    by_id = {i: token for token, i in whole["model"]["vocab"].items()} | {token["id"]: token["content"] for token in whole["added_tokens"]}
    return [by_id.get(i, "") for i in range(max(by_id) + 1)]


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, stop in slices(batch):
            for data, words in pieces(batch.column("text").slice(start, stop - start), CASED):
                _, first, n = np.unique(words.hashes, return_index=True, return_counts=True)
                short = words.stops[first] - words.starts[first] <= LONGEST_WORD
                spans = zip(words.starts[first[short]].tolist(), words.stops[first[short]].tolist(), strict=True)
                yield pa.record_batch([pa.array([data[a:b] for a, b in spans], pa.binary()), pa.array(n[short])], names=["word", "n"])


def frequent_words(docs: DataFrame, most: int = FREQUENT_WORDS) -> DataFrame:
    """``word, n``: the ``most`` frequent words of up to ``LONGEST_WORD`` bytes, counted over all texts."""
    counts = docs.select(F.col("text").cast("string").alias("text")).mapInArrow(_count_words, "word binary, n long")
    return counts.groupBy("word").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "word").limit(most)


def compile_frequent_words(docs: DataFrame, vocabulary: str, most: int = FREQUENT_WORDS) -> str:
    """Write the automaton of the frequent words to the shared folder, send it to all executors, return its name."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Vocabulary(vocabulary)
        for batch in batches:
            ids = [encoder.encode(word.decode()) for word in batch.column("word").to_pylist()]
            yield pa.record_batch([batch.column("word"), pa.array(ids, pa.list_(pa.int32()))], names=["word", "ids"])

    rows = frequent_words(docs, most).repartition(8).mapInArrow(encode, "word binary, ids array<int>").toArrow()
    entries = dict(zip(rows.column("word").to_pylist(), rows.column("ids").to_pylist(), strict=True))
    content = io.BytesIO()
    np.save(content, build_lexicon(entries))
    path = write_file(docs.sparkSession, "lexicon", content.getvalue())
    docs.sparkSession.sparkContext.addFile(path)
    return path.rsplit("/", 1)[1]


def encode_texts(docs: DataFrame, vocabulary_path: str, most: int = FREQUENT_WORDS) -> DataFrame:
    """``doc_id, ids``: the token ids of every text, without tokens added at its ends."""
    with open(vocabulary_path, encoding="utf-8") as file:
        vocabulary = file.read()
    Vocabulary(vocabulary)  # refuses unsuitable files before any work is done
    docs = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    lexicon_name = compile_frequent_words(docs, vocabulary, most)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon = Lexicon(np.load(SparkFiles.get(lexicon_name), mmap_mode="r"))
        encoder = Vocabulary(vocabulary)

        def ids_of(data: bytes, starts: np.ndarray, stops: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            """An array of ids, where in it those of each given word begin, and how many they are."""
            places = lexicon.find(np.frombuffer(data, np.uint8), starts, stops)
            first, counts = lexicon.offsets[places], lexicon.offsets[places + 1] - lexicon.offsets[places]
            unseen = places < 0
            found, total = [lexicon.ids], len(lexicon.ids)
            for some in np.split(np.flatnonzero(unseen), range(WORDS_TOGETHER, unseen.sum(), WORDS_TOGETHER)):
                spans = zip(starts[some].tolist(), stops[some].tolist(), strict=True)
                ids, begins, counts[some] = encoder.encode_words([data[a:b].decode() for a, b in spans])
                first[some] = begins + total
                found.append(ids)
                total += len(ids)
            return np.concatenate(found), first, counts

        for batch in batches:
            for start, stop in slices(batch, limit=SLICE_BYTES):
                found, lengths = [], np.zeros(stop - start, np.int64)
                for data, words in pieces(batch.column("text").slice(start, stop - start), CASED, SLICE_BYTES):
                    _, one, word = np.unique(words.hashes, return_index=True, return_inverse=True)
                    ids, first, counts = ids_of(data, words.starts[one], words.stops[one])
                    counts, first = counts[word], first[word]
                    ends = np.concatenate([[0], np.cumsum(counts)])
                    found.append(ids[np.arange(ends[-1]) + np.repeat(first - ends[:-1], counts)].astype(np.int32))
                    lengths += np.diff(ends[words.bounds])
                offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
                values = np.concatenate(found) if found else np.zeros(0, np.int32)
                yield pa.record_batch([batch.column("doc_id").slice(start, stop - start), pa.ListArray.from_arrays(offsets, values)], names=["doc_id", "ids"])

    schema = T.StructType([docs.schema["doc_id"], T.StructField("ids", T.ArrayType(T.IntegerType()))])
    return docs.mapInArrow(encode, schema)


def decode_ids(encoded: DataFrame, vocabulary_path: str) -> DataFrame:
    """``doc_id, ids, text``: the texts that ids stand for, special tokens included."""
    with open(vocabulary_path, encoding="utf-8") as file:
        names = token_names(file.read())

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = pa.array(names)
        for batch in batches:
            sizes = pc.fill_null(pc.list_value_length(batch.column("ids")), 0).to_numpy(zero_copy_only=False)
            group = np.cumsum(sizes, dtype=np.int64) // DECODED_TOKENS
            bounds = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(sizes)]
            for start, stop in zip(bounds, bounds[1:]):
                part = batch.slice(start, stop - start)
                offsets = np.concatenate([[0], np.cumsum(sizes[start:stop])]).astype(np.int32)
                texts = pc.binary_join(pa.ListArray.from_arrays(offsets, tokens.take(part.column("ids").flatten())), " ")
                yield pa.record_batch([part.column("doc_id"), part.column("ids"), texts], names=["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, T.StructType([*encoded.select("doc_id", "ids").schema, T.StructField("text", T.StringType())]))


def token_digests(docs: DataFrame, vocabulary_path: str) -> DataFrame:
    """Encode all texts, decode them again and return digests of ids and decoded texts."""
    return decode_ids(encode_texts(docs, vocabulary_path), vocabulary_path).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"))


def token_digests_from_tables(spark: SparkSession, base_dir: str, vocabulary_path: str | None = None) -> DataFrame:
    """Digests for ``documents``; the vocabulary defaults to the lower-case word vocabulary in ``$TOKENIZER_DIR``."""
    path = vocabulary_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return token_digests(spark.read.parquet(f"{base_dir}/documents.parquet"), path)
