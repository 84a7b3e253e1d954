"""Plain-Python versions of the text rules, used to check the Spark jobs on small inputs."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import regex

SENTENCE = regex.compile(r"[^.!?\n]+[.!?]*")
TOKEN = regex.compile(r"[\p{L}\p{N}]+(?:['’-][\p{L}\p{N}]+)*|[^\p{L}\p{N} \t\r\n]")
NEG = {"not", "no", "never"}
STOP = {".", ",", ";", ":", "!", "?"}


def sentences(text):
    if text is None:
        return []
    out = [s.strip(" \t\r") for s in SENTENCE.findall(text)]
    return [s for s in out if s]


def tokens(sentence):
    return TOKEN.findall(sentence)


def doc_tokens(text):
    return [(si, ti, t) for si, s in enumerate(sentences(text)) for ti, t in enumerate(tokens(s))]


def features(toks):
    out = set()
    negated = False
    for t in toks:
        low = t.lower()
        if low in STOP:
            out.add(low)
            negated = False
            continue
        out.add("not_" + low if negated else low)
        if low in NEG:
            negated = not negated
    return out


def fit_weights(doc_feats, labels):
    n = {"positive": Counter(), "negative": Counter()}
    for review_id, label in labels:
        for f in doc_feats.get(review_id, ()):
            n[label][f] += 1
    vocab = set(n["positive"]) | set(n["negative"])
    t_pos, t_neg, v = sum(n["positive"].values()), sum(n["negative"].values()), len(vocab)
    return {
        f: math.log((n["positive"][f] + 1) / (t_pos + v)) - math.log((n["negative"][f] + 1) / (t_neg + v))
        for f in vocab
    }


def classify(feats, weights):
    known = [weights[f] for f in feats if f in weights]
    if not known:
        return "na"
    s = round(sum(known), 6)
    return "positive" if s > 0 else "negative" if s < 0 else "na"


def fit_pos(sentences_tagged):
    counts = {"pair": defaultdict(Counter), "word": defaultdict(Counter), "suffix": defaultdict(Counter)}
    for sent in sentences_tagged:
        prev = ""
        for tok, tag in sent:
            counts["pair"][prev + "\t" + tok][tag] += 1
            counts["word"][tok][tag] += 1
            counts["suffix"][tok[-3:]][tag] += 1
            prev = tok
    return {
        kind: {ctx: min(c.items(), key=lambda kv: (-kv[1], kv[0]))[0] for ctx, c in table.items()}
        for kind, table in counts.items()
    }


def tag_pos(sentence_tokens, lookup):
    out = []
    prev = ""
    for tok in sentence_tokens:
        tag = (lookup["pair"].get(prev + "\t" + tok) or lookup["word"].get(tok)
               or lookup["suffix"].get(tok[-3:]) or "NN")
        out.append(tag)
        prev = tok
    return out


def gazetteer_index(rows):
    best = {}
    for phrase, typ in rows:
        key = tuple(tokens(phrase))
        if not key:
            continue
        if key not in best or typ < best[key]:
            best[key] = typ
    return best


def tag_entities(sentence_tokens, index):
    max_n = max((len(k) for k in index), default=1)
    tags = ["O"] * len(sentence_tokens)
    i = 0
    while i < len(sentence_tokens):
        hit = None
        for n in range(min(max_n, len(sentence_tokens) - i), 0, -1):
            key = tuple(sentence_tokens[i:i + n])
            if key in index:
                hit = (n, index[key])
                break
        if hit:
            n, typ = hit
            tags[i] = "B-" + typ
            for j in range(i + 1, i + n):
                tags[j] = "I-" + typ
            i += n
        else:
            i += 1
    return tags


def chunks(sentence_tokens, tags):
    out = []
    cur = None
    for idx, (tok, tag) in enumerate(zip(sentence_tokens, tags)):
        typ = None if tag == "O" else tag.split("-", 1)[1]
        if typ is None:
            cur = None
            continue
        if cur is None or tag.startswith("B-") or cur["type"] != typ:
            cur = {"start": idx, "toks": [tok], "type": typ}
            out.append(cur)
        else:
            cur["toks"].append(tok)
    return [(c["start"], " ".join(c["toks"]), c["type"]) for c in out]


def within_one_edit(a, b):
    if a == b:
        return False
    la, lb = len(a), len(b)
    if abs(la - lb) > 1:
        return False
    if la == lb:
        return sum(x != y for x, y in zip(a, b)) == 1
    if la > lb:
        a, b, la, lb = b, a, lb, la
    i = 0
    while i < la and a[i] == b[i]:
        i += 1
    return a[i:] == b[i + 1:]


def correct(token, lexicon):
    if not regex.fullmatch(r"\p{L}+", token):
        return token
    low = token.lower()
    if low in lexicon:
        return token
    cands = [(-f, w) for w, f in lexicon.items() if within_one_edit(low, w)]
    return min(cands)[1] if cands else token
