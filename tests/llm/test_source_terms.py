import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa

from quillgrid.llm.source_terms import source_divergence
from quillgrid.llm.words import pieces

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def lowered(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text)


def brute(rows, min_docs, top):
    docs, groups = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in rows:
        terms = TERM.findall(lowered(text or ""))
        docs[lang or ""].update(set(terms))
        groups[lang or "", source or ""].update(terms)
    out = set()
    for lang in docs:
        kept = [t for t, n in docs[lang].items() if n >= min_docs]

        def shares(counts):
            total = sum(counts[t] for t in kept)
            return {t: 1 + 10**9 * (counts[t] + 5) // (total + 5 * len(kept)) for t in kept}

        sources = {s: shares(c) for (g, s), c in groups.items() if g == lang}
        whole = shares(sum((c for (g, _), c in groups.items() if g == lang), Counter()))
        for source, p in sources.items():
            pairs = [(-sum(abs(p[t] - q[t]) for t in kept), other) for other, q in sources.items() if other != source]
            more = [(whole[t] - p[t], t) for t in kept if groups[lang, source][t] and p[t] > whole[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(more, key=lambda x: (x[0], x[1].encode()))[:top])):
                out |= {(lang, source, part, item, -value, rank) for rank, (value, item) in enumerate(found, 1)}
    return out


def test_same_as_counting_one_by_one(spark):
    rng = random.Random(5)
    pieces_ = ["Alpha", "alpha,", "(alpha)", "beta-Beta", "don't", "É", "é", " x", "2nd", "--", "\U00020000a", "tab\tbed", "ÀB", "gamma"]
    rows = [(rng.choice(["en", "fr", None]), rng.choice(["a", "b", "c", "Z", None]), " ".join(rng.choices(pieces_, k=rng.randrange(12)))) for _ in range(300)]
    rows += [("en", "a", None), ("xx", "only", "rare words"), ("xx", "silent", ""), ("yy", None, None)]
    # clashing names of extra columns
    docs = spark.createDataFrame([(*r, 1, "x", 2) for r in rows], "lang string, source string, text string, term int, chunk string, n int").repartition(5)
    found = [tuple(r) for r in source_divergence(docs, min_docs=20, top=3).collect()]
    assert len(found) == len(set(found)) and set(found) == brute(rows, 20, 3)
    assert source_divergence(docs.limit(0)).count() == 0


def test_long_texts_are_cut_between_words():
    text = "word " * 50 + "x" * 300 + " é" * 40 + "\n" + "y" * 90
    parts = [[data[a:b] for a, b in zip(words.starts, words.stops)] for data, words in pieces(pa.array([text]), limit=64)]
    assert len(parts) > 3 and [w for part in parts for w in part] == text.encode().split()
    whole = np.concatenate([words.hashes for _, words in pieces(pa.array([text]), limit=64)])
    assert (whole == next(pieces(pa.array([text])))[1].hashes).all()
