"""Expected-result SQL (DuckDB dialect) for the review analytics, over ``book_reviews`` and ``book_details``."""

_LIKED = r"""
WITH liked AS (
  SELECT * FROM book_reviews
  WHERE score >= 4 AND text IS NOT NULL AND regexp_matches(text, '[^ ]')
    AND title IS NOT NULL AND title <> ''
)
"""

FILTER_REVIEWS_SQL = _LIKED + "SELECT * FROM liked"

SCORE_STATS_SQL = _LIKED + """
SELECT score, CAST(count(*) AS BIGINT) AS n_reviews, avg(length(text)) AS avg_len,
       CAST(min(length(text)) AS INTEGER) AS min_len, CAST(max(length(text)) AS INTEGER) AS max_len
FROM liked GROUP BY score
"""

USER_STATS_SQL = _LIKED + """
SELECT user_id, CAST(count(*) AS BIGINT) AS n_reviews, avg(score) AS avg_score, avg(length(text)) AS avg_len
FROM liked GROUP BY user_id HAVING count(*) >= 3
"""

JOIN_BOOKS_SQL = _LIKED + """
SELECT l.review_id, l.book_id, l.title, l.price, l.user_id, l.profile_name, l.helpfulness, l.score,
       l.review_time, l.summary, l.text, l.loaded_at,
       b.description, b.authors, b.publisher, b.published_date, b.categories, b.ratings_count
FROM liked l JOIN book_details b ON l.title = b.title
"""

USER_CATEGORY_STATS_SQL = _LIKED + """
SELECT l.user_id, b.categories, CAST(count(*) AS BIGINT) AS n_reviews, avg(l.score) AS avg_score,
       avg(l.price) AS avg_price
FROM liked l JOIN book_details b ON l.title = b.title
GROUP BY l.user_id, b.categories HAVING count(*) >= 2
"""

CATEGORY_STATS_SQL = _LIKED + """
SELECT b.categories, CAST(count(*) AS BIGINT) AS n_reviews, avg(l.score) AS avg_score, avg(l.price) AS avg_price
FROM liked l JOIN book_details b ON l.title = b.title
GROUP BY b.categories
"""

TOP_REVIEWED_BOOKS_SQL = _LIKED + """
SELECT CAST(row_number() OVER (ORDER BY n_reviews DESC, title) AS INTEGER) AS rank, title, n_reviews
FROM (SELECT title, CAST(count(*) AS BIGINT) AS n_reviews FROM liked GROUP BY title)
QUALIFY rank <= 20
"""

LIMIT_REVIEWS_SQL = """
SELECT * FROM book_reviews ORDER BY review_id, loaded_at LIMIT 50000
"""

CURRENT_REVIEWS_SQL = """
SELECT * FROM book_reviews
QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY loaded_at DESC) = 1
"""

REVIEWS_CSV_ROUND_TRIP_SQL = """
SELECT review_id, NULLIF(book_id, '') AS book_id, NULLIF(title, '') AS title, price,
       NULLIF(user_id, '') AS user_id, NULLIF(profile_name, '') AS profile_name,
       NULLIF(helpfulness, '') AS helpfulness, score, review_time, NULLIF(summary, '') AS summary,
       NULLIF(text, '') AS text, loaded_at
FROM book_reviews
"""

DAILY_REVIEW_COUNTS_SQL = """
SELECT CAST(review_time AT TIME ZONE 'UTC' AS DATE) AS day,
       CAST(count(*) FILTER (WHERE loaded_at <= review_time + INTERVAL 7 DAY) AS BIGINT) AS n_reviews,
       avg(score) FILTER (WHERE loaded_at <= review_time + INTERVAL 7 DAY) AS avg_score,
       CAST(count(*) FILTER (WHERE loaded_at > review_time + INTERVAL 7 DAY) AS BIGINT) AS n_late
FROM book_reviews GROUP BY 1
"""
