"""Expected-result SQL (DuckDB dialect) for the splitting and part-of-speech queries.

The sentence and token patterns are the ones in ``functions/text.py``; DuckDB's
regular expressions support the same Unicode classes and leftmost-first
alternation, so the splits agree.
"""

_DOCUMENTS = """
documents AS (
  SELECT review_id AS doc_id, text FROM book_reviews
  QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY loaded_at DESC) = 1
)
"""

_SENTENCES = r"""
sentence_lists AS (
  SELECT doc_id,
         list_filter(
           list_transform(regexp_extract_all(coalesce(text, ''), '[^.!?\n]+[.!?]*'),
                          lambda s: regexp_replace(s, '^[ \t\r]+|[ \t\r]+$', '', 'g')),
           lambda s: s <> '') AS sents
  FROM documents
),
sentences AS (
  SELECT doc_id, CAST(i - 1 AS INTEGER) AS sent_idx, sents[i] AS sentence
  FROM sentence_lists, range(1, len(sents) + 1) AS r(i)
)
"""

_TOKENS = r"""
token_lists AS (
  SELECT doc_id, sent_idx,
         regexp_extract_all(sentence, '[\p{L}\p{N}]+(?:[''’-][\p{L}\p{N}]+)*|[^\p{L}\p{N} \t\r\n]') AS toks
  FROM sentences
),
tokens AS (
  SELECT doc_id, sent_idx, CAST(i - 1 AS INTEGER) AS tok_idx, toks[i] AS token
  FROM token_lists, range(1, len(toks) + 1) AS r(i)
)
"""

TEXT_DOCUMENTS_SQL = "WITH " + _DOCUMENTS + "SELECT doc_id, text FROM documents"

TEXT_SENTENCES_SQL = "WITH " + _DOCUMENTS + "," + _SENTENCES + "SELECT doc_id, sent_idx, sentence FROM sentences"

TEXT_TOKENS_SQL = ("WITH " + _DOCUMENTS + "," + _SENTENCES + "," + _TOKENS
                   + "SELECT doc_id, sent_idx, tok_idx, token FROM tokens")

TOKEN_FREQUENCY_SQL = ("WITH " + _DOCUMENTS + "," + _SENTENCES + "," + _TOKENS
                       + "SELECT lower(token) AS word, CAST(count(*) AS BIGINT) AS frequency FROM tokens GROUP BY 1")

_POS_CONTEXTS = """
tagged AS (
  SELECT token, pos,
         coalesce(lag(token) OVER (PARTITION BY sentence_id ORDER BY tok_idx), '') AS prev
  FROM {training}
),
contexts AS (
  SELECT 'pair' AS kind, prev || chr(9) || token AS context, pos FROM tagged
  UNION ALL SELECT 'word', token, pos FROM tagged
  UNION ALL SELECT 'suffix', right(token, 3), pos FROM tagged
),
lookup AS (
  SELECT kind, context, arg_min(pos, struct_pack(neg := -c, tag := pos)) AS tag, CAST(sum(c) AS BIGINT) AS n
  FROM (SELECT kind, context, pos, count(*) AS c FROM contexts GROUP BY ALL)
  GROUP BY kind, context
)
"""

POS_TAG_LOOKUP_SQL = "WITH " + _POS_CONTEXTS.format(training="pos_training") + "SELECT kind, context, tag, n FROM lookup"

POS_MODEL_EVALUATION_SQL = (
    "WITH train AS (SELECT * FROM pos_training WHERE sentence_id % 10 <> 0), "
    + _POS_CONTEXTS.format(training="train")
    + """,
test AS (
  SELECT token, pos,
         coalesce(lag(token) OVER (PARTITION BY sentence_id ORDER BY tok_idx), '') AS prev
  FROM pos_training WHERE sentence_id % 10 = 0
),
predicted AS (
  SELECT t.pos AS gold,
         coalesce(p.tag, w.tag, s.tag, 'NN') AS tag
  FROM test t
  LEFT JOIN lookup p ON p.kind = 'pair' AND p.context = t.prev || chr(9) || t.token
  LEFT JOIN lookup w ON w.kind = 'word' AND w.context = t.token
  LEFT JOIN lookup s ON s.kind = 'suffix' AND s.context = right(t.token, 3)
)
SELECT CAST(count(*) AS BIGINT) AS n_tokens,
       CAST(count(*) FILTER (WHERE tag = gold) AS BIGINT) AS n_correct,
       count(*) FILTER (WHERE tag = gold) / count(*) AS accuracy
FROM predicted
""")

_FEATURES = """
marked AS (
  SELECT doc_id, sent_idx, tok_idx, lower(token) AS low,
         CAST(lower(token) IN ('not', 'no', 'never') AS INTEGER) AS is_neg,
         lower(token) IN ('.', ',', ';', ':', '!', '?') AS is_stop
  FROM tokens
),
running AS (
  SELECT *, sum(is_neg) OVER w AS neg_upto
  FROM marked
  WINDOW w AS (PARTITION BY doc_id ORDER BY sent_idx, tok_idx ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
based AS (
  SELECT *, coalesce(last_value(CASE WHEN is_stop THEN neg_upto END IGNORE NULLS) OVER w, 0) AS neg_base
  FROM running
  WINDOW w AS (PARTITION BY doc_id ORDER BY sent_idx, tok_idx ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
features AS (
  SELECT DISTINCT doc_id,
         CASE WHEN NOT is_stop AND (neg_upto - is_neg - neg_base) % 2 = 1 THEN 'not_' || low ELSE low END AS feature
  FROM based
)
"""

_WEIGHTS = """
counts AS (
  SELECT f.feature,
         CAST(count(*) FILTER (WHERE l.label = 'positive') AS BIGINT) AS n_pos,
         CAST(count(*) FILTER (WHERE l.label = 'negative') AS BIGINT) AS n_neg
  FROM ({labels}) l JOIN features f ON f.doc_id = l.review_id
  GROUP BY f.feature
),
weights AS (
  SELECT feature, n_pos, n_neg,
         ln((n_pos + 1) / ((SELECT sum(n_pos) FROM counts) + (SELECT count(*) FROM counts)))
         - ln((n_neg + 1) / ((SELECT sum(n_neg) FROM counts) + (SELECT count(*) FROM counts))) AS weight
  FROM counts
),
sentiment AS (
  SELECT d.doc_id,
         CASE WHEN s.s > 0 THEN 'positive' WHEN s.s < 0 THEN 'negative' ELSE 'na' END AS sentiment
  FROM documents d
  LEFT JOIN (SELECT f.doc_id, round(sum(w.weight), 6) AS s
             FROM features f JOIN weights w ON w.feature = f.feature GROUP BY f.doc_id) s
    ON s.doc_id = d.doc_id
)
"""

_ALL_LABELS = "SELECT review_id, label FROM sentiment_labels"
_TRAIN_LABELS = "SELECT review_id, label FROM sentiment_labels WHERE review_id % 4 <> 0"

_TEXT_BASE = "WITH " + _DOCUMENTS + "," + _SENTENCES + "," + _TOKENS + "," + _FEATURES + ","

SENTIMENT_FEATURE_WEIGHTS_SQL = (_TEXT_BASE + _WEIGHTS.format(labels=_ALL_LABELS)
                                 + "SELECT feature, n_pos, n_neg, weight FROM weights")

TEXT_SENTIMENT_SQL = _TEXT_BASE + _WEIGHTS.format(labels=_ALL_LABELS) + "SELECT doc_id, sentiment FROM sentiment"

SENTIMENT_MODEL_EVALUATION_SQL = _TEXT_BASE + _WEIGHTS.format(labels=_TRAIN_LABELS) + """
SELECT CAST(count(*) AS BIGINT) AS n_test,
       CAST(count(*) FILTER (WHERE s.sentiment = l.label) AS BIGINT) AS n_correct,
       count(*) FILTER (WHERE s.sentiment = l.label) / count(*) AS accuracy
FROM sentiment_labels l LEFT JOIN sentiment s ON s.doc_id = l.review_id
WHERE l.review_id % 4 = 0
"""

SENTIMENT_DISTRIBUTION_SQL = _TEXT_BASE + _WEIGHTS.format(labels=_ALL_LABELS) + """
SELECT [sentiment] AS sentiment_result, CAST(count(*) AS BIGINT) AS count FROM sentiment GROUP BY sentiment
"""

SENTIMENT_SCORE_AGREEMENT_SQL = _TEXT_BASE + _WEIGHTS.format(labels=_ALL_LABELS) + """,
scores AS (
  SELECT review_id, score FROM book_reviews
  QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY loaded_at DESC) = 1
),
grouped AS (
  SELECT c.score, s.sentiment, CAST(count(*) AS BIGINT) AS n_docs
  FROM sentiment s JOIN scores c ON c.review_id = s.doc_id
  GROUP BY c.score, s.sentiment
)
SELECT score, sentiment, n_docs, n_docs / sum(n_docs) OVER (PARTITION BY score) AS share FROM grouped
"""

_TOKEN_POS = """
pos_lookup_all AS (
  SELECT kind, context, arg_min(pos, struct_pack(neg := -c, tag := pos)) AS tag
  FROM (
    SELECT kind, context, pos, count(*) AS c FROM (
      SELECT 'pair' AS kind, coalesce(lag(token) OVER (PARTITION BY sentence_id ORDER BY tok_idx), '') || chr(9) || token AS context, pos FROM pos_training
      UNION ALL SELECT 'word', token, pos FROM pos_training
      UNION ALL SELECT 'suffix', right(token, 3), pos FROM pos_training
    ) GROUP BY ALL
  ) GROUP BY kind, context
),
token_pos AS (
  SELECT t.doc_id, t.sent_idx, t.tok_idx, t.token, coalesce(p.tag, w.tag, s.tag, 'NN') AS pos
  FROM (SELECT *, coalesce(lag(token) OVER (PARTITION BY doc_id, sent_idx ORDER BY tok_idx), '') AS prev FROM tokens) t
  LEFT JOIN pos_lookup_all p ON p.kind = 'pair' AND p.context = t.prev || chr(9) || t.token
  LEFT JOIN pos_lookup_all w ON w.kind = 'word' AND w.context = t.token
  LEFT JOIN pos_lookup_all s ON s.kind = 'suffix' AND s.context = right(t.token, 3)
)
"""

TEXT_POS_SQL = ("WITH " + _DOCUMENTS + "," + _SENTENCES + "," + _TOKENS + "," + _TOKEN_POS
                + "SELECT doc_id, sent_idx, tok_idx, token, pos FROM token_pos")

_POS_FREQUENCY = _TEXT_BASE + _WEIGHTS.format(labels=_ALL_LABELS) + "," + _TOKEN_POS + """,
pos_frequency AS (
  SELECT s.sentiment AS label, p.pos, CAST(count(*) AS BIGINT) AS count
  FROM token_pos p JOIN sentiment s ON s.doc_id = p.doc_id
  WHERE s.sentiment IN ('positive', 'negative')
  GROUP BY s.sentiment, p.pos
)
"""

POS_FREQUENCY_FOR_SQL = _POS_FREQUENCY + "SELECT label, pos, count FROM pos_frequency"

POS_COMPARISON_SQL = _POS_FREQUENCY + """,
side AS (
  SELECT pos,
         CAST(coalesce(sum(count) FILTER (WHERE label = 'positive'), 0) AS BIGINT) AS pos_count,
         CAST(coalesce(sum(count) FILTER (WHERE label = 'negative'), 0) AS BIGINT) AS neg_count
  FROM pos_frequency GROUP BY pos
)
SELECT pos, pos_count, neg_count,
       coalesce(pos_count / nullif(sum(pos_count) OVER (), 0), 0)
       - coalesce(neg_count / nullif(sum(neg_count) OVER (), 0), 0) AS pos_share
FROM side
"""

TEXT_EMBED_SQL = ("WITH " + _DOCUMENTS + "," + _SENTENCES + "," + _TOKENS + """
SELECT t.doc_id, t.sent_idx, t.tok_idx, t.token,
       coalesce(v.vector, list_transform(range((SELECT max(len(vector)) FROM word_vectors)),
                                         lambda i: CAST(0.0 AS FLOAT))) AS embedding
FROM tokens t LEFT JOIN word_vectors v ON v.word = lower(t.token)
""")

_GAZETTEER = r"""
phrase_tokens AS (
  SELECT regexp_extract_all(phrase, '[\p{L}\p{N}]+(?:[''’-][\p{L}\p{N}]+)*|[^\p{L}\p{N} \t\r\n]') AS toks, entity_type
  FROM entity_gazetteer
),
phrases AS (
  SELECT array_to_string(toks, ' ') AS key, max(len(toks)) AS n, min(toks[1]) AS first, min(entity_type) AS entity_type
  FROM phrase_tokens WHERE len(toks) > 0 GROUP BY 1
),
longest AS (
  SELECT t.doc_id, t.sent_idx, t.tok_idx AS start, arg_max(p.n, p.n) AS n, arg_max(p.entity_type, p.n) AS t
  FROM tokens t
  JOIN token_lists l ON l.doc_id = t.doc_id AND l.sent_idx = t.sent_idx
  JOIN phrases p ON p.first = t.token
   AND array_to_string(l.toks[t.tok_idx + 1 : t.tok_idx + p.n], ' ') = p.key
  GROUP BY ALL
),
visited AS (
  WITH RECURSIVE walk(doc_id, sent_idx, pos, len) AS (
    SELECT doc_id, sent_idx, 0, len(toks) FROM token_lists WHERE len(toks) > 0
    UNION ALL
    SELECT w.doc_id, w.sent_idx, w.pos + coalesce(m.n, 1), w.len
    FROM walk w LEFT JOIN longest m ON m.doc_id = w.doc_id AND m.sent_idx = w.sent_idx AND m.start = w.pos
    WHERE w.pos + coalesce(m.n, 1) < w.len
  )
  SELECT * FROM walk
),
chunks AS (
  SELECT m.doc_id, m.sent_idx, CAST(m.start AS INTEGER) AS start_tok,
         array_to_string(l.toks[m.start + 1 : m.start + m.n], ' ') AS entity, m.t AS entity_type, m.n
  FROM visited v
  JOIN longest m ON m.doc_id = v.doc_id AND m.sent_idx = v.sent_idx AND m.start = v.pos
  JOIN token_lists l ON l.doc_id = m.doc_id AND l.sent_idx = m.sent_idx
),
ner AS (
  SELECT t.doc_id, t.sent_idx, t.tok_idx, t.token,
         CASE WHEN c.start_tok IS NULL THEN 'O'
              WHEN t.tok_idx = c.start_tok THEN 'B-' || c.entity_type
              ELSE 'I-' || c.entity_type END AS ner
  FROM tokens t LEFT JOIN chunks c
    ON c.doc_id = t.doc_id AND c.sent_idx = t.sent_idx
   AND t.tok_idx >= c.start_tok AND t.tok_idx < c.start_tok + c.n
)
"""

_NER_BASE = "WITH " + _DOCUMENTS + "," + _SENTENCES + "," + _TOKENS + "," + _GAZETTEER

TEXT_NER_GAZETTEER_SQL = _NER_BASE + "SELECT doc_id, sent_idx, tok_idx, token, ner FROM ner"

TEXT_ENTITY_CHUNKS_SQL = _NER_BASE + "SELECT doc_id, sent_idx, start_tok, entity, entity_type FROM chunks"

ENTITY_FREQUENCY_SQL = _NER_BASE + "SELECT entity, CAST(count(*) AS BIGINT) AS count FROM chunks GROUP BY entity"

NER_TAG_FREQUENCY_SQL = _NER_BASE + "SELECT ner AS tag, CAST(count(*) AS BIGINT) AS count FROM ner GROUP BY ner"

_MENTIONS = (_TEXT_BASE + _WEIGHTS.format(labels=_ALL_LABELS) + "," + _GAZETTEER + """,
mentions AS (
  SELECT [s.sentiment] AS sentiment_result, s.sentiment, c.entity
  FROM chunks c JOIN sentiment s ON s.doc_id = c.doc_id
  WHERE c.entity NOT LIKE '%''%'
),
comparison AS (
  SELECT entity,
         CAST(count(*) FILTER (WHERE sentiment = 'positive') AS BIGINT) AS pos_count,
         CAST(count(*) FILTER (WHERE sentiment = 'negative') AS BIGINT) AS neg_count
  FROM mentions GROUP BY entity
  HAVING count(*) FILTER (WHERE sentiment IN ('positive', 'negative')) > 0
)
""")

ENTITY_MENTIONS_SQL = _MENTIONS + "SELECT sentiment_result, entity FROM mentions"

ENTITY_FREQUENCY_BY_SENTIMENT_SQL = _MENTIONS + """
SELECT sentiment_result, entity, CAST(count(*) AS BIGINT) AS count FROM mentions GROUP BY ALL
"""

ENTITY_FREQUENCY_FOR_SQL = _MENTIONS + """
SELECT sentiment AS label, entity, CAST(count(*) AS BIGINT) AS count
FROM mentions WHERE sentiment IN ('positive', 'negative') GROUP BY ALL
"""

ENTITY_COMPARISON_SQL = _MENTIONS + "SELECT entity, pos_count, neg_count FROM comparison"

TOP_ENTITIES_SQL = _MENTIONS + """
SELECT 'pos_count' AS ranked_by,
       CAST(row_number() OVER (ORDER BY pos_count DESC, entity) AS INTEGER) AS rank, entity, pos_count, neg_count
FROM comparison QUALIFY rank <= 20
UNION ALL
SELECT 'neg_count', CAST(row_number() OVER (ORDER BY neg_count DESC, entity) AS INTEGER) AS rank,
       entity, pos_count, neg_count
FROM comparison QUALIFY rank <= 20
"""

ANNOTATE_REVIEWS_SQL = _TEXT_BASE + _WEIGHTS.format(labels=_ALL_LABELS) + "," + _GAZETTEER + "," + _TOKEN_POS + """
SELECT d.doc_id, [s.sentiment] AS sentiment_result,
       coalesce((SELECT list(c.entity ORDER BY c.sent_idx, c.start_tok) FROM chunks c WHERE c.doc_id = d.doc_id), []) AS entities_result,
       coalesce((SELECT list(p.pos ORDER BY p.sent_idx, p.tok_idx) FROM token_pos p WHERE p.doc_id = d.doc_id), []) AS pos_result
FROM documents d JOIN sentiment s ON s.doc_id = d.doc_id
"""

# Blurbs are documents of their own, with ids below 0 that no label names.
_WITH_BLURBS = r"""
blurbs AS (SELECT -row_number() OVER () AS blurb_id, title, description FROM book_details),
documents AS (
  SELECT * FROM (
    SELECT review_id AS doc_id, text FROM book_reviews
    QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY loaded_at DESC) = 1
  )
  UNION ALL SELECT blurb_id, description FROM blurbs
)
"""

BLURB_ANNOTATION_SQL = ("WITH " + _WITH_BLURBS + "," + _SENTENCES + "," + _TOKENS + "," + _FEATURES + ","
                        + _WEIGHTS.format(labels=_ALL_LABELS) + "," + _GAZETTEER + """,
names AS (SELECT doc_id, list(entity ORDER BY sent_idx, start_tok) AS entities FROM chunks GROUP BY doc_id)
SELECT b.title, b.description, [s.sentiment] AS sentiment_result, coalesce(n.entities, []) AS entities_result
FROM blurbs b JOIN sentiment s ON s.doc_id = b.blurb_id LEFT JOIN names n ON n.doc_id = b.blurb_id
""")
