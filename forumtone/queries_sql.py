"""DuckDB SQL stating what the named queries return, from the input tables.

Each constant is a standalone statement over the input tables registered as
views under their own names (``post_lines``, ``comment_lines``,
``user_lines``, ``topic_records``, ``word_lists``).  The statements derive
everything from the raw lines with SQL alone (regular expressions for the
XML rows, joins for the word lists), so comparing them with the Spark
queries checks the Spark plans against an independent formulation.

Only the five XML entities that forum dumps use are decoded (``&lt;``,
``&gt;``, ``&quot;``, ``&amp;`` and ``&#xA;``, plus ``&apos;``, ``&#xD;`` and
``&#x9;``); attribute values are read in double quotes.
"""

from __future__ import annotations

# ----------------------------------------------------------------- building blocks

WS = r"[ \t\n\x0B\f\r]"
XML_WS = r"[ \t\r\n]"
NAME = r"[A-Za-z_:][A-Za-z0-9_.:-]*"
ENTITY = r"&(?:lt|gt|amp|quot|apos|#x[0-9A-Fa-f]+|#[0-9]+);"
WELL_FORMED_ROW = (
    rf"^<row(?:{XML_WS}+{NAME}{XML_WS}*={XML_WS}*"
    rf"(?:\"[^\"<&]*(?:{ENTITY}[^\"<&]*)*\"|'[^'<&]*(?:{ENTITY}[^'<&]*)*'))*"
    rf"{XML_WS}*(?:/>|>[^<&]*</row{XML_WS}*>)$"
)
ATTRIBUTE = rf"{XML_WS}({NAME}){XML_WS}*={XML_WS}*\"([^\"]*)\""
INTEGER = r"^[+-]?[0-9]+$"
DATE_TEXT = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})(?:[T ]([0-9]{2}):([0-9]{2}):([0-9]{2})(?:\.([0-9]{1,9}))?)?$"
MISSING_TS = "TIMESTAMP '0001-01-01 00:00:00'"


def _q(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


def _attr(name: str) -> str:
    return f"CASE WHEN list_contains(names, {_q(name)}) THEN vals[list_position(names, {_q(name)})] END"


def _decode(expr: str) -> str:
    out = f"regexp_replace({expr}, '[\\t\\n\\r]', ' ', 'g')"
    for entity, char in (("&#xA;", "chr(10)"), ("&#xD;", "chr(13)"), ("&#x9;", "chr(9)"), ("&lt;", "'<'"),
                         ("&gt;", "'>'"), ("&quot;", "'\"'"), ("&apos;", "''''"), ("&amp;", "'&'")):
        out = f"replace({out}, {_q(entity)}, {char})"
    return out


def _int_ok(expr: str, width: str = "BIGINT") -> str:
    return f"({expr} IS NULL OR (regexp_matches({expr}, {_q(INTEGER)}) AND try_cast({expr} AS {width}) IS NOT NULL))"


def _ts(expr: str) -> str:
    def part(i: int) -> str:
        return f"regexp_extract({expr}, {_q(DATE_TEXT)}, {i})"

    hour = f"coalesce(nullif({part(4)}, ''), '00')"
    minute = f"coalesce(nullif({part(5)}, ''), '00')"
    second = f"coalesce(nullif({part(6)}, ''), '00')"
    frac = f"left({part(7)} || '000000', 6)"
    text = (f"{part(1)} || '-' || {part(2)} || '-' || {part(3)} || ' ' || {hour} || ':' || {minute} || ':' || "
            f"{second} || '.' || {frac}")
    return (f"(CASE WHEN regexp_matches({expr}, {_q(DATE_TEXT)}) AND CAST({second} AS INT) < 60 "
            f"THEN try_cast({text} AS TIMESTAMP) END)")


def _escape(expr: str) -> str:
    return f"replace(replace(replace(replace({expr}, '&', '&amp;'), '<', '&lt;'), '>', '&gt;'), '\"', '&quot;')"


def clean_body_sql(expr: str) -> str:
    out = f"regexp_replace({_escape(expr)}, '&lt;[^\\n\\r\\x{{85}}\\x{{2028}}\\x{{2029}}]+?&gt;', '', 'g')"
    out = f"regexp_replace({out}, {_q(WS + '+')}, ' ', 'g')"
    return f"replace(replace({out}, '&quot;', ''''), '&amp;', '')"


def clean_text_sql(expr: str) -> str:
    out = f"replace({_escape(expr)}, '&quot;', '''')"
    out = f"regexp_replace({out}, {_q(WS + '+')}, ' ', 'g')"
    return f"replace({out}, '&amp;', '')"


def clean_tags_sql(expr: str) -> str:
    out = f"replace(replace({_escape(expr)}, '&lt;', ''), '&gt;', ' ')"
    return f"regexp_replace({out}, {_q(WS + '+')}, ' ', 'g')"


def tokenize_sql(expr: str) -> str:
    letters = f"lower(regexp_replace({expr}, {_q('[^A-Za-z_ ' + chr(9) + chr(10) + chr(11) + chr(12) + chr(13) + ']')}, '', 'g'))"
    return f"list_filter(string_split_regex({letters}, {_q(WS + '+')}), lambda x: x <> '')"


def _xml(source: str) -> str:
    """Adds ok (well-formed, no repeated attribute), names and vals to (origin, value[, valid]) rows."""
    trimmed = "trim(value, ' ' || chr(9) || chr(13) || chr(10))"
    return f"""
    SELECT *, coalesce(regexp_matches({trimmed}, {_q(WELL_FORMED_ROW)}), false)
              AND len(list_distinct(names)) = len(names) AS ok
    FROM (SELECT *, regexp_extract_all(value, {_q(ATTRIBUTE)}, 1) AS names,
                    regexp_extract_all(value, {_q(ATTRIBUTE)}, 2) AS vals
          FROM {source})"""


DUMP_POST_ROWS = f"""
    SELECT file_name || ':' || CAST(line_no AS VARCHAR) AS origin,
           trim(line, ' ' || chr(9) || chr(13) || chr(10) || chr(11) || chr(12)) AS value, true AS valid
    FROM post_lines WHERE starts_with(line, '  <row')"""
DUMP_COMMENT_ROWS = DUMP_POST_ROWS.replace("post_lines", "comment_lines")


def _messages(topic: str) -> str:
    return f"""
    SELECT topic || '/' || CAST("partition" AS VARCHAR) || '/' || CAST("offset" AS VARCHAR) AS origin,
           coalesce(try(decode(value)), '') AS value, try(decode(value)) IS NOT NULL AS valid
    FROM topic_records WHERE topic = {_q(topic)}"""


POST_INTS = ["Id", "PostTypeId", "Score", "ViewCount", "OwnerUserId", "AnswerCount", "CommentCount",
             "FavoriteCount"]


def _posts_parsed(source: str) -> str:
    attrs = {n: _attr(n) for n in POST_INTS + ["CreationDate", "Title", "Body", "Tags"]}
    parent = f"coalesce({_attr('ParentId')}, {_attr('ParentID')})"
    dec = {n: _decode(attrs[n]) for n in POST_INTS + ["CreationDate", "Title", "Body", "Tags"]}
    dec["ParentId"] = _decode(parent)
    checks = " AND ".join(_int_ok(dec[n]) for n in POST_INTS + ["ParentId"])
    date_ok = f"({dec['CreationDate']} IS NULL OR {_ts(dec['CreationDate'])} IS NOT NULL)"

    def num(n: str) -> str:
        return f"coalesce(CAST({dec[n]} AS BIGINT), -1)"

    return f"""
    SELECT origin, value, (valid AND ok AND {checks} AND {date_ok}) AS accepted,
           'Post' AS rowKey, {num('Id')} AS postId, {num('PostTypeId')} AS postTypeId,
           {num('ParentId')} AS parentId,
           CASE WHEN {dec['CreationDate']} IS NULL THEN {MISSING_TS} ELSE {_ts(dec['CreationDate'])} END
               AS creationDateTime,
           {num('Score')} AS score, {num('ViewCount')} AS viewCount,
           coalesce({dec['Title']}, 'N/A') AS title, coalesce({dec['Body']}, 'N/A') AS body,
           {num('OwnerUserId')} AS ownerUserId, coalesce({dec['Tags']}, 'N/A') AS tags,
           {num('AnswerCount')} AS answerCount, {num('CommentCount')} AS commentCount,
           {num('FavoriteCount')} AS favoriteCount
    FROM ({_xml(source)})"""


def _comments_parsed(source: str) -> str:
    names = ["Id", "PostId", "Score", "UserId", "CreationDate", "Text"]
    dec = {n: _decode(_attr(n)) for n in names}
    checks = " AND ".join([_int_ok(dec["Id"]), _int_ok(dec["PostId"]), _int_ok(dec["Score"], "INTEGER"),
                           _int_ok(dec["UserId"])])
    date_ok = f"({dec['CreationDate']} IS NULL OR {_ts(dec['CreationDate'])} IS NOT NULL)"
    return f"""
    SELECT origin, value, (valid AND ok AND {checks} AND {date_ok}) AS accepted,
           'Comment' AS rowKey, coalesce(CAST({dec['Id']} AS BIGINT), -1) AS commentId,
           coalesce(CAST({dec['PostId']} AS BIGINT), 0) AS postId,
           coalesce(CAST({dec['Score']} AS INTEGER), -1) AS score,
           coalesce({dec['Text']}, 'N/A') AS text,
           CASE WHEN {dec['CreationDate']} IS NULL THEN {MISSING_TS} ELSE {_ts(dec['CreationDate'])} END
               AS creationDate,
           coalesce(CAST({dec['UserId']} AS BIGINT), -1) AS userId
    FROM ({_xml(source)})"""


USERS = f"""
    SELECT file_name, line_no, CAST({_decode(_attr('Id'))} AS BIGINT) AS Id,
           {_decode(_attr('DisplayName'))} AS DisplayName, {_decode(_attr('Location'))} AS Location
    FROM ({_xml('''(SELECT file_name, line_no, trim(line, ' ' || chr(9) || chr(13) || chr(10) || chr(11) || chr(12)) AS value
                    FROM user_lines
                    WHERE starts_with(trim(line, ' ' || chr(9) || chr(13) || chr(10) || chr(11) || chr(12)), '<row'))''')})
    WHERE ok AND {_int_ok(_decode(_attr('Id')))}"""

LEXICON = """
    SELECT entry AS word, bool_or(list_name = 'positive') AS pos, bool_or(list_name = 'negative') AS neg
    FROM word_lists GROUP BY entry"""

SWAPPED_LEXICON = """
    SELECT entry AS word, bool_or(list_name = 'negative') AS pos, bool_or(list_name = 'positive') AS neg
    FROM word_lists GROUP BY entry"""


def _scored(texts: str, lexicon: str = LEXICON) -> str:
    """(origin, rowKey, id, text) -> adds tokens, n_tokens, pos_score, neg_score, tot_score, avg_score, label."""
    return f"""
    WITH t AS (SELECT *, {tokenize_sql('text')} AS tokens FROM ({texts})),
         lex AS ({lexicon}),
         hits AS (SELECT origin, sum(CAST(lex.pos AS INTEGER)) AS p, sum(CAST(lex.neg AS INTEGER)) AS n
                  FROM (SELECT origin, unnest(tokens) AS tok FROM t) u JOIN lex ON u.tok = lex.word
                  GROUP BY origin),
         s AS (SELECT t.*, CAST(len(tokens) AS INTEGER) AS n_tokens,
                      CAST(coalesce(hits.p, 0) AS INTEGER) AS pos_score,
                      CAST(coalesce(hits.n, 0) AS INTEGER) AS neg_score
               FROM t LEFT JOIN hits USING (origin))
    SELECT *, pos_score - neg_score AS tot_score,
           CASE WHEN n_tokens = 0 THEN NULL
                ELSE CAST(CAST(pos_score - neg_score AS DOUBLE) / n_tokens AS FLOAT) END AS avg_score,
           CASE WHEN n_tokens = 0 THEN 'NOT_UNDERSTOOD'
                WHEN 10 * (pos_score - neg_score) >= 3 * n_tokens THEN 'VERY_POSITIVE'
                WHEN 20 * (pos_score - neg_score) >= n_tokens THEN 'POSITIVE'
                WHEN 20 * (pos_score - neg_score) > -n_tokens THEN 'NEUTRAL'
                WHEN 10 * (pos_score - neg_score) > -3 * n_tokens THEN 'NEGATIVE'
                ELSE 'VERY_NEGATIVE' END AS sentiment_label
    FROM s"""


def _dimension() -> str:
    return f"SELECT Id AS id, DisplayName AS name, Location AS location FROM ({USERS})"


def _posts_table(source: str, lexicon: str = LEXICON) -> str:
    return f"""
    WITH p AS (SELECT * FROM ({_posts_parsed(source)}) WHERE accepted),
         c AS (SELECT origin, rowKey, postId AS id, {clean_body_sql('body')} AS text FROM p),
         sc AS ({_scored('SELECT * FROM c', lexicon)}),
         u AS ({_dimension()})
    SELECT p.rowKey, p.postId, p.postTypeId, p.parentId, p.creationDateTime, p.score, p.viewCount,
           {clean_text_sql('p.title')} AS title, sc.sentiment_label, sc.avg_score, sc.pos_score, sc.neg_score,
           sc.tot_score, sc.text AS body, p.ownerUserId, {clean_tags_sql('p.tags')} AS tags, p.answerCount,
           p.commentCount, p.favoriteCount, coalesce(u.name, 'Missing user name') AS userName,
           coalesce(u.location, 'Missing location') AS location
    FROM p JOIN sc USING (origin) LEFT JOIN u ON p.ownerUserId = u.id"""


def _comments_table(source: str) -> str:
    return f"""
    WITH p AS (SELECT * FROM ({_comments_parsed(source)}) WHERE accepted),
         c AS (SELECT origin, rowKey, commentId AS id, {clean_text_sql('text')} AS text FROM p),
         sc AS ({_scored('SELECT * FROM c')}),
         u AS ({_dimension()})
    SELECT p.rowKey, p.commentId, p.postId, p.score, sc.sentiment_label, sc.avg_score, sc.pos_score,
           sc.neg_score, sc.tot_score, sc.text AS text, p.creationDate, p.userId,
           coalesce(u.name, 'Missing user name') AS userName, coalesce(u.location, 'Missing location') AS location
    FROM p JOIN sc USING (origin) LEFT JOIN u ON p.userId = u.id"""


BACKFILL_POSTS_SQL = _posts_table(f"({DUMP_POST_ROWS})")
BACKFILL_COMMENTS_SQL = _comments_table(f"({DUMP_COMMENT_ROWS})")
STREAM_POSTS_SQL = _posts_table(f"({_messages('forum.posts')})")
STREAM_COMMENTS_SQL = _comments_table(f"({_messages('forum.comments')})")
POSTS_TABLE = f"({BACKFILL_POSTS_SQL}) UNION ALL ({STREAM_POSTS_SQL})"

# The stored posts re-scored with the two word lists exchanged.
RESCORE_POSTS_SQL = _posts_table(f"({DUMP_POST_ROWS})", SWAPPED_LEXICON)
COMMENTS_TABLE = f"({BACKFILL_COMMENTS_SQL}) UNION ALL ({STREAM_COMMENTS_SQL})"

# ----------------------------------------------------------------- inputs and records

DUMP_ROWS_SQL = """
    SELECT file_name, line_no, 'Post' AS key,
           trim(line, ' ' || chr(9) || chr(13) || chr(10) || chr(11) || chr(12)) AS value
    FROM post_lines WHERE starts_with(line, '  <row')
    UNION ALL
    SELECT file_name, line_no, 'Comment' AS key,
           trim(line, ' ' || chr(9) || chr(13) || chr(10) || chr(11) || chr(12)) AS value
    FROM comment_lines WHERE starts_with(line, '  <row')"""

USERS_XML_SCAN_SQL = USERS
USERS_DIMENSION_SQL = _dimension()
LEXICON_LOAD_SQL = LEXICON

PARSE_POSTS_SQL = f"""
    SELECT rowKey, postId, postTypeId, parentId, creationDateTime, score, viewCount, title, body, ownerUserId,
           tags, answerCount, commentCount, favoriteCount
    FROM ({_posts_parsed(f'({DUMP_POST_ROWS})')}) WHERE accepted"""

PARSE_COMMENTS_SQL = f"""
    SELECT rowKey, commentId, postId, score, text, creationDate, userId
    FROM ({_comments_parsed(f'({DUMP_COMMENT_ROWS})')}) WHERE accepted"""

REJECT_COUNTS_SQL = f"""
    SELECT 'post_lines' AS source, count(*) FILTER (WHERE accepted) AS accepted,
           count(*) FILTER (WHERE NOT accepted) AS rejected FROM ({_posts_parsed(f'({DUMP_POST_ROWS})')})
    UNION ALL
    SELECT 'comment_lines', count(*) FILTER (WHERE accepted), count(*) FILTER (WHERE NOT accepted)
    FROM ({_comments_parsed(f'({DUMP_COMMENT_ROWS})')})
    UNION ALL
    SELECT 'forum.posts', count(*) FILTER (WHERE accepted), count(*) FILTER (WHERE NOT accepted)
    FROM ({_posts_parsed(f"({_messages('forum.posts')})")})
    UNION ALL
    SELECT 'forum.comments', count(*) FILTER (WHERE accepted), count(*) FILTER (WHERE NOT accepted)
    FROM ({_comments_parsed(f"({_messages('forum.comments')})")})"""

def _first_rejects(source: str, parsed: str) -> str:
    return f"""
    SELECT '{source}' AS source, f.file_name, count(*) FILTER (WHERE p.accepted) AS accepted,
           count(*) FILTER (WHERE NOT p.accepted) AS rejected,
           f.file_name || ':' || min(CAST(split_part(p.origin, ':', -1) AS BIGINT)) FILTER (WHERE NOT p.accepted) AS first_rejected
    FROM (SELECT DISTINCT file_name FROM {source}) f
    LEFT JOIN ({parsed}) p ON regexp_replace(p.origin, ':[0-9]+$', '') = f.file_name
    GROUP BY f.file_name"""


BACKFILL_REJECTS_STRICT_SQL = f"""
    {_first_rejects('post_lines', _posts_parsed(f'({DUMP_POST_ROWS})'))}
    UNION ALL
    {_first_rejects('comment_lines', _comments_parsed(f'({DUMP_COMMENT_ROWS})'))}"""

CLEAN_BODY_SQL = f"""
    SELECT origin, postId, {clean_body_sql('body')} AS body
    FROM ({_posts_parsed(f'({DUMP_POST_ROWS})')}) WHERE accepted"""

CLEAN_TITLES_SQL = f"""
    SELECT origin, postId, {clean_text_sql('title')} AS title
    FROM ({_posts_parsed(f'({DUMP_POST_ROWS})')}) WHERE accepted"""

CLEAN_TAGS_SQL = f"""
    SELECT origin, postId, {clean_tags_sql('tags')} AS tags
    FROM ({_posts_parsed(f'({DUMP_POST_ROWS})')}) WHERE accepted"""

# Parsed comments stamped with the fixed instant 2019-04-01 09:05:07.987 UTC.
BATCH_STAMP_SQL = f"""
    SELECT origin, commentId, strftime(TIMESTAMP '2019-04-01 09:05:07.987', '%Y-%m-%d_%H:%M:%S.')
           || left(strftime(TIMESTAMP '2019-04-01 09:05:07.987', '%g'), 1) AS stamp
    FROM ({_comments_parsed(f'({DUMP_COMMENT_ROWS})')}) WHERE accepted"""

CLEAN_COMMENT_TEXT_SQL = f"""
    SELECT origin, commentId, {clean_text_sql('text')} AS text
    FROM ({_comments_parsed(f'({DUMP_COMMENT_ROWS})')}) WHERE accepted"""

EVENT_TIMESTAMPS_SQL = f"""
    SELECT origin, {_decode(_attr('CreationDate'))} AS raw,
           CASE WHEN {_attr('CreationDate')} IS NULL THEN {MISSING_TS}
                ELSE {_ts(_decode(_attr('CreationDate')))} END AS ts
    FROM ({_xml(f'(({DUMP_POST_ROWS}) UNION ALL ({DUMP_COMMENT_ROWS}))')})
    WHERE ok"""

_TEXTS = f"""
    SELECT origin, rowKey, postId AS id, {clean_body_sql('body')} AS text
    FROM ({_posts_parsed(f'({DUMP_POST_ROWS})')}) WHERE accepted
    UNION ALL
    SELECT origin, rowKey, commentId AS id, {clean_text_sql('text')} AS text
    FROM ({_comments_parsed(f'({DUMP_COMMENT_ROWS})')}) WHERE accepted"""

TOKENIZE_SQL = f"SELECT origin, rowKey, id, {tokenize_sql('text')} AS tokens FROM ({_TEXTS})"

POLARITY_COUNTS_SQL = f"SELECT origin, rowKey, id, pos_score, neg_score FROM ({_scored(_TEXTS)})"
SENTIMENT_SCORES_SQL = f"SELECT origin, rowKey, id, n_tokens, tot_score, avg_score FROM ({_scored(_TEXTS)})"
SENTIMENT_LABELS_SQL = f"SELECT origin, rowKey, id, sentiment_label FROM ({_scored(_TEXTS)})"

LEXICON_MATCH_SQL = f"""
    WITH t AS ({TOKENIZE_SQL}),
         u AS (SELECT origin, rowKey, CAST(generate_subscripts(tokens, 1) - 1 AS INTEGER) AS position,
                      unnest(tokens) AS token FROM t),
         lex AS ({LEXICON})
    SELECT u.origin, u.rowKey, u.position, u.token,
           CAST(coalesce(lex.pos, false) AS INTEGER) AS pos, CAST(coalesce(lex.neg, false) AS INTEGER) AS neg
    FROM u LEFT JOIN lex ON u.token = lex.word"""

LEXICON_WORD_COUNTS_SQL = f"""
    WITH m AS ({LEXICON_MATCH_SQL})
    SELECT 'positive' AS list_name, token AS word, count(*) AS occurrences, count(DISTINCT origin) AS texts
    FROM m WHERE pos = 1 GROUP BY token
    UNION ALL
    SELECT 'negative', token, count(*), count(DISTINCT origin) FROM m WHERE neg = 1 GROUP BY token"""

LEXICON_CANDIDATES_SQL = f"""
    WITH t AS (SELECT tokens, sentiment_label LIKE '%POSITIVE' AS pos, sentiment_label LIKE '%NEGATIVE' AS neg
               FROM ({TOKENIZE_SQL}) JOIN ({SENTIMENT_LABELS_SQL}) USING (origin, rowKey)),
         w AS (SELECT unnest(list_distinct(tokens)) AS word, pos, neg FROM t),
         n AS (SELECT count(*) FILTER (WHERE pos) AS p, count(*) FILTER (WHERE neg) AS n FROM t)
    SELECT word, count(*) AS texts, count(*) FILTER (WHERE pos) AS positive_texts,
           count(*) FILTER (WHERE neg) AS negative_texts,
           ((count(*) FILTER (WHERE pos) + 1) / (any_value(n.p) + 1))
           / ((count(*) FILTER (WHERE neg) + 1) / (any_value(n.n) + 1)) AS lean
    FROM w, n WHERE word NOT IN (SELECT entry FROM word_lists WHERE entry IS NOT NULL) GROUP BY word"""

LEXICON_VALIDATION_SQL = """
    WITH w AS (SELECT *, min(line_no) OVER (PARTITION BY list_name, entry) AS first_line FROM word_lists),
         other AS (SELECT DISTINCT entry, CASE WHEN list_name = 'positive' THEN 'negative' ELSE 'positive' END
                   AS list_name FROM word_lists)
    SELECT * FROM (
        SELECT w.list_name, w.line_no, w.entry,
               CASE WHEN w.entry = '' THEN 'empty'
                    WHEN w.line_no > w.first_line THEN 'duplicate'
                    WHEN NOT regexp_matches(w.entry, '^[a-z_]+$') THEN 'never_matches'
                    WHEN o.entry IS NOT NULL THEN 'in_both_lists' END AS issue
        FROM w LEFT JOIN other o ON w.entry = o.entry AND w.list_name = o.list_name)
    WHERE issue IS NOT NULL"""

ENRICH_POSTS_SQL = f"""
    WITH p AS (SELECT * FROM ({_posts_parsed(f'({DUMP_POST_ROWS})')}) WHERE accepted), u AS ({_dimension()})
    SELECT p.origin, p.postId, p.ownerUserId, coalesce(u.name, 'Missing user name') AS userName,
           coalesce(u.location, 'Missing location') AS location
    FROM p LEFT JOIN u ON p.ownerUserId = u.id"""

ENRICH_COMMENTS_SQL = f"""
    WITH p AS (SELECT * FROM ({_comments_parsed(f'({DUMP_COMMENT_ROWS})')}) WHERE accepted), u AS ({_dimension()})
    SELECT p.origin, p.commentId, p.userId, coalesce(u.name, 'Missing user name') AS userName,
           coalesce(u.location, 'Missing location') AS location
    FROM p LEFT JOIN u ON p.userId = u.id"""

DUPLICATE_USER_IDS_SQL = f"""
    SELECT id, sum(n) AS rows, count(*) AS distinct_rows
    FROM (SELECT id, name, location, count(*) AS n FROM ({_dimension()}) WHERE id IS NOT NULL GROUP BY ALL)
    GROUP BY id HAVING sum(n) > 1"""

BUILD_USERS_DIMENSION_SQL = f"SELECT id AS _1, {{'name': name, 'location': location}} AS _2 FROM ({_dimension()})"

# ----------------------------------------------------------------- reports over the stored tables

POST_SENTIMENT_DISTRIBUTION_SQL = f"""
    SELECT sentiment_label, count(*) AS Counter FROM ({POSTS_TABLE}) GROUP BY sentiment_label"""

COMMENT_SENTIMENT_DISTRIBUTION_SQL = f"""
    SELECT sentiment_label, count(*) AS Counter FROM ({COMMENTS_TABLE}) GROUP BY sentiment_label"""

SENTIMENT_SHARE_SQL = f"""
    WITH c AS (SELECT 'Post' AS rowKey, sentiment_label, count(*) AS Counter FROM ({POSTS_TABLE}) GROUP BY 2
               UNION ALL
               SELECT 'Comment', sentiment_label, count(*) FROM ({COMMENTS_TABLE}) GROUP BY 2)
    SELECT rowKey, sentiment_label, Counter,
           CAST(round_even(CAST(Counter AS DECIMAL(38, 10)) * 100 / sum(Counter) OVER (PARTITION BY rowKey), 2)
                AS DOUBLE) AS share
    FROM c"""

DAILY_POST_COUNTS_SQL = f"""
    SELECT CAST(creationDateTime AS DATE) AS Date, count(*) AS count FROM ({POSTS_TABLE}) GROUP BY 1"""

DAILY_POSTS_IN_RANGE_SQL = f"""
    SELECT CAST(creationDateTime AS DATE) AS Date, count(*) AS count FROM ({POSTS_TABLE})
    WHERE CAST(creationDateTime AS DATE) BETWEEN DATE '2019-03-31' AND DATE '2019-05-02' GROUP BY 1"""

DAILY_COMMENT_COUNTS_SQL = f"""
    SELECT CAST(creationDate AS DATE) AS Date, count(*) AS count FROM ({COMMENTS_TABLE}) GROUP BY 1"""

DAILY_SENTIMENT_MIX_SQL = f"""
    SELECT CAST(creationDateTime AS DATE) AS Date, sentiment_label, count(*) AS count
    FROM ({POSTS_TABLE}) GROUP BY 1, 2"""

_TAGS = f"""
    SELECT DISTINCT tag, postId, avg_score, sentiment_label FROM (
        SELECT unnest(string_split(tags, ' ')) AS tag, postId, avg_score, sentiment_label FROM ({POSTS_TABLE}))
    WHERE tag <> '' AND tag <> 'N/A'"""

TOP_TAGS_BY_POSTS_SQL = f"""
    SELECT tag, count(DISTINCT postId) AS posts FROM ({_TAGS}) GROUP BY tag
    ORDER BY posts DESC, tag LIMIT 10"""

TOP_POSTS_BY_VIEWS_SQL = f"""
    WITH best AS (SELECT postId, max(viewCount) AS viewCount FROM ({POSTS_TABLE}) GROUP BY postId)
    SELECT b.postId, min(p.title) AS title, b.viewCount
    FROM best b JOIN ({POSTS_TABLE}) p ON p.postId = b.postId AND p.viewCount = b.viewCount
    GROUP BY b.postId, b.viewCount ORDER BY b.viewCount DESC, b.postId LIMIT 10"""

_TAG_MEANS = f"""
    SELECT tag, count(DISTINCT postId) AS scored_posts, avg(CAST(avg_score AS DOUBLE)) AS mean_score
    FROM (SELECT DISTINCT tag, postId, avg_score FROM ({_TAGS}) WHERE avg_score IS NOT NULL) GROUP BY tag"""

EXTREME_SENTIMENT_TAGS_SQL = f"""
    WITH m AS ({_TAG_MEANS})
    SELECT DISTINCT tag, mean_score FROM (
        (SELECT tag, mean_score FROM m ORDER BY round(mean_score, 6) DESC, tag LIMIT 10)
        UNION ALL
        (SELECT tag, mean_score FROM m ORDER BY round(mean_score, 6) ASC, tag LIMIT 10))"""

TAG_SENTIMENT_SUMMARY_SQL = f"""
    WITH t AS ({_TAGS}), m AS ({_TAG_MEANS})
    SELECT t.tag, count(DISTINCT t.postId) AS posts, any_value(m.mean_score) AS mean_score,
           count(DISTINCT t.postId) FILTER (WHERE t.sentiment_label IN ('POSITIVE', 'VERY_POSITIVE')) AS positive,
           count(DISTINCT t.postId) FILTER (WHERE t.sentiment_label IN ('NEGATIVE', 'VERY_NEGATIVE')) AS negative
    FROM t LEFT JOIN m USING (tag) GROUP BY t.tag"""

SENTIMENT_BY_LOCATION_SQL = f"""
    SELECT 'Post' AS rowKey, location, sentiment_label, count(*) AS Counter FROM ({POSTS_TABLE}) GROUP BY 2, 3
    UNION ALL
    SELECT 'Comment', location, sentiment_label, count(*) FROM ({COMMENTS_TABLE}) GROUP BY 2, 3"""

AUTHOR_SENTIMENT_SQL = f"""
    WITH a AS (SELECT ownerUserId AS author_id, userName, 1 AS is_post, avg_score FROM ({POSTS_TABLE})
               UNION ALL
               SELECT userId, userName, 0, avg_score FROM ({COMMENTS_TABLE}))
    SELECT author_id, userName, sum(is_post) AS posts, sum(1 - is_post) AS comments,
           avg(CAST(avg_score AS DOUBLE)) AS mean_score
    FROM a GROUP BY author_id, userName"""

POST_COMMENT_SENTIMENT_SQL = f"""
    WITH c AS (SELECT postId, count(*) AS comments, avg(CAST(avg_score AS DOUBLE)) AS mean_score,
                      count(*) FILTER (WHERE sentiment_label IN ('NEGATIVE', 'VERY_NEGATIVE')) AS negative
               FROM ({COMMENTS_TABLE}) GROUP BY postId),
         p AS (SELECT DISTINCT postId FROM ({POSTS_TABLE}))
    SELECT c.*, p.postId IS NOT NULL AS post_found FROM c LEFT JOIN p USING (postId)"""

UNMATCHED_AUTHORS_SQL = f"""
    WITH a AS (SELECT 'Post' AS rowKey, ownerUserId AS author_id FROM ({POSTS_TABLE})
               UNION ALL
               SELECT 'Comment', userId FROM ({COMMENTS_TABLE})),
         u AS (SELECT DISTINCT id FROM ({_dimension()}) WHERE id IS NOT NULL)
    SELECT rowKey, author_id, count(*) AS rows FROM a
    WHERE author_id NOT IN (SELECT id FROM u) GROUP BY rowKey, author_id"""

SENTIMENT_BY_POST_TYPE_SQL = f"""
    SELECT postTypeId, sentiment_label, count(*) AS Counter FROM ({POSTS_TABLE}) GROUP BY 1, 2"""

QUESTION_ANSWER_SENTIMENT_SQL = f"""
    WITH a AS (SELECT parentId, postId, avg(CAST(avg_score AS DOUBLE)) AS s,
                      max(CASE WHEN sentiment_label IN ('NEGATIVE', 'VERY_NEGATIVE') THEN 1 ELSE 0 END) AS neg
               FROM ({POSTS_TABLE}) WHERE postTypeId = 2 GROUP BY parentId, postId),
         agg AS (SELECT parentId AS postId, count(*) AS answers, avg(s) AS answers_mean_score,
                        sum(neg) AS negative_answers FROM a GROUP BY parentId),
         q AS (SELECT postId, avg(CAST(avg_score AS DOUBLE)) AS question_score
               FROM (SELECT DISTINCT postId, avg_score FROM ({POSTS_TABLE}) WHERE postTypeId = 1) GROUP BY postId)
    SELECT q.postId, q.question_score, agg.answers, agg.answers_mean_score, agg.negative_answers
    FROM q JOIN agg USING (postId)"""

INCREMENTAL_TAG_SUMMARY_SQL = f"""
    WITH t AS (SELECT DISTINCT unnest(list_filter(string_split(tags, ' '), lambda x: x <> '')) AS tag, postId, part
               FROM (SELECT tags, postId, 1 AS part FROM ({BACKFILL_POSTS_SQL}) UNION ALL
                     SELECT tags, postId, 2 FROM ({STREAM_POSTS_SQL}))),
         f AS (SELECT tag, postId, min(part) AS part FROM t GROUP BY ALL)
    SELECT s.*, n.new_posts
    FROM ({TAG_SENTIMENT_SUMMARY_SQL}) s
    JOIN (SELECT tag, count(*) FILTER (WHERE part = 2) AS new_posts FROM f GROUP BY tag) n USING (tag)"""

# Queries whose result SQL can state, by name.
# ----------------------------------------------------------------- merged, streamed and rewritten tables

_POST_SOURCES = f"({DUMP_POST_ROWS}) UNION ALL ({_messages('forum.posts')})"

# The origin of each post's newest record: messages before lines, then the last one sent or stored.
_NEWEST_POSTS = f"""
    SELECT origin FROM (
        SELECT origin, row_number() OVER (
            PARTITION BY CASE WHEN postId = -1 THEN origin ELSE CAST(postId AS VARCHAR) END
            ORDER BY from_log DESC, sent DESC, place DESC, file_name DESC, number DESC) AS age
        FROM ({_posts_parsed(f'({_POST_SOURCES})')})
        JOIN (SELECT file_name || ':' || CAST(line_no AS VARCHAR) AS origin, false AS from_log, NULL AS sent, 0 AS place,
                     file_name, line_no AS number FROM post_lines
              UNION ALL
              SELECT topic || '/' || CAST("partition" AS VARCHAR) || '/' || CAST("offset" AS VARCHAR), true, "timestamp",
                     "partition", '', "offset" FROM topic_records) USING (origin)
        WHERE accepted)
    WHERE age = 1"""

CURRENT_POSTS_SQL = _posts_table(f"(SELECT * FROM ({_POST_SOURCES}) WHERE origin IN ({_NEWEST_POSTS}))")

COMPACT_COMMENTS_SQL = f"SELECT *, CAST(creationDate AS DATE) AS day FROM ({COMMENTS_TABLE})"

STREAM_TO_CSV_SQL = f"""
    SELECT rowKey, postId AS id, creationDateTime AS created, sentiment_label, avg_score, title, tags, body AS text, userName,
           location FROM ({STREAM_POSTS_SQL})
    UNION ALL
    SELECT rowKey, commentId, creationDate, sentiment_label, avg_score, NULL, NULL, text, userName, location
    FROM ({STREAM_COMMENTS_SQL})"""

_MESSAGE_TEXTS = f"""
    SELECT origin, rowKey, postId AS id, creationDateTime AS created, {clean_body_sql('body')} AS text
    FROM ({_posts_parsed(f"({_messages('forum.posts')})")}) WHERE accepted
    UNION ALL
    SELECT origin, rowKey, commentId, creationDate, {clean_text_sql('text')}
    FROM ({_comments_parsed(f"({_messages('forum.comments')})")}) WHERE accepted"""

STREAM_SENTIMENT_TREND_SQL = f"""
    SELECT rowKey, date_trunc('hour', created) AS hour, count(*) AS messages, avg(CAST(avg_score AS DOUBLE)) AS mean_score,
           count(*) FILTER (WHERE sentiment_label IN ('POSITIVE', 'VERY_POSITIVE')) AS positive,
           count(*) FILTER (WHERE sentiment_label IN ('NEGATIVE', 'VERY_NEGATIVE')) AS negative
    FROM ({_scored(_MESSAGE_TEXTS)}) GROUP BY ALL"""

_NEGATIVE_COMMENTS = f"""
    SELECT DISTINCT postId, commentId, creationDate FROM ({STREAM_COMMENTS_SQL})
    WHERE sentiment_label IN ('NEGATIVE', 'VERY_NEGATIVE') AND postId NOT IN (0, -1) AND creationDate <> {MISSING_TS}"""

STREAM_HEATED_THREADS_SQL = f"""
    WITH c AS (SELECT *, creationDate - lag(creationDate) OVER (PARTITION BY postId ORDER BY creationDate) <= INTERVAL 24 HOUR AS follows
               FROM ({_NEGATIVE_COMMENTS})),
         s AS (SELECT *, count(*) FILTER (WHERE follows IS NOT TRUE) OVER (PARTITION BY postId ORDER BY creationDate) AS series FROM c)
    SELECT postId, min(creationDate) AS started, max(creationDate) AS ended, count(*) AS comments
    FROM s GROUP BY postId, series HAVING count(*) >= 3"""

STREAM_FIRST_ANSWERS_SQL = f"""
    WITH p AS (SELECT * FROM ({_posts_parsed(f"({_messages('forum.posts')})")})
               WHERE accepted AND postId <> -1 AND creationDateTime <> {MISSING_TS})
    SELECT q.postId AS question_id, q.creationDateTime AS asked, count(DISTINCT a.postId) AS answers,
           arg_min(a.postId, (a.creationDateTime, a.postId)) AS first_answer_id, min(a.creationDateTime) AS answered
    FROM (SELECT DISTINCT postId, creationDateTime FROM p WHERE postTypeId = 1) q
    LEFT JOIN (SELECT * FROM p WHERE postTypeId = 2) a ON a.parentId = q.postId
    GROUP BY q.postId, q.creationDateTime"""

DISCUSSION_THREADS_SQL = f"""
    WITH p AS (SELECT *, CASE WHEN postTypeId = 2 AND parentId <> -1 THEN parentId ELSE postId END AS thread_id
               FROM ({POSTS_TABLE}) WHERE postId <> -1),
         r AS (SELECT DISTINCT thread_id, rowKey, postId AS id, creationDateTime AS created, sentiment_label, avg_score FROM p
               UNION
               SELECT coalesce(t.thread_id, c.postId), c.rowKey, c.commentId, c.creationDate, c.sentiment_label, c.avg_score
               FROM ({COMMENTS_TABLE}) c LEFT JOIN (SELECT DISTINCT postId, thread_id FROM p) t USING (postId)
               WHERE c.postId NOT IN (0, -1))
    SELECT thread_id, CAST(row_number() OVER w AS INTEGER) AS position, rowKey, id, created, sentiment_label, avg_score,
           avg(CAST(avg_score AS DOUBLE)) OVER w AS running_score
    FROM r WINDOW w AS (PARTITION BY thread_id ORDER BY created, rowKey DESC, id, avg_score NULLS FIRST
                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"""

ORACLE_SQL = {
    "dump_rows": DUMP_ROWS_SQL,
    "users_xml_scan": USERS_XML_SCAN_SQL,
    "users_dimension": USERS_DIMENSION_SQL,
    "users_parquet_scan": USERS_DIMENSION_SQL,
    "build_users_dimension": BUILD_USERS_DIMENSION_SQL,
    "lexicon_load": LEXICON_LOAD_SQL,
    "parse_posts": PARSE_POSTS_SQL,
    "parse_comments": PARSE_COMMENTS_SQL,
    "reject_counts": REJECT_COUNTS_SQL,
    "backfill_rejects_strict": BACKFILL_REJECTS_STRICT_SQL,
    "clean_body": CLEAN_BODY_SQL,
    "clean_titles": CLEAN_TITLES_SQL,
    "clean_tags": CLEAN_TAGS_SQL,
    "clean_comment_text": CLEAN_COMMENT_TEXT_SQL,
    "event_timestamps": EVENT_TIMESTAMPS_SQL,
    "tokenize": TOKENIZE_SQL,
    "lexicon_match": LEXICON_MATCH_SQL,
    "polarity_counts": POLARITY_COUNTS_SQL,
    "sentiment_scores": SENTIMENT_SCORES_SQL,
    "sentiment_labels": SENTIMENT_LABELS_SQL,
    "lexicon_word_counts": LEXICON_WORD_COUNTS_SQL,
    "lexicon_candidates": LEXICON_CANDIDATES_SQL,
    "lexicon_validation": LEXICON_VALIDATION_SQL,
    "enrich_posts": ENRICH_POSTS_SQL,
    "enrich_comments": ENRICH_COMMENTS_SQL,
    "duplicate_user_ids": DUPLICATE_USER_IDS_SQL,
    "backfill_posts": BACKFILL_POSTS_SQL,
    "backfill_comments": BACKFILL_COMMENTS_SQL,
    "stream_posts": STREAM_POSTS_SQL,
    "stream_comments": STREAM_COMMENTS_SQL,
    "export_posts_csv": BACKFILL_POSTS_SQL,
    "rescore_posts": RESCORE_POSTS_SQL,
    "batch_stamp": BATCH_STAMP_SQL,
    "export_comments_csv": BACKFILL_COMMENTS_SQL,
    "post_sentiment_distribution": POST_SENTIMENT_DISTRIBUTION_SQL,
    "comment_sentiment_distribution": COMMENT_SENTIMENT_DISTRIBUTION_SQL,
    "sentiment_share": SENTIMENT_SHARE_SQL,
    "daily_post_counts": DAILY_POST_COUNTS_SQL,
    "daily_posts_in_range": DAILY_POSTS_IN_RANGE_SQL,
    "daily_comment_counts": DAILY_COMMENT_COUNTS_SQL,
    "daily_sentiment_mix": DAILY_SENTIMENT_MIX_SQL,
    "top_tags_by_posts": TOP_TAGS_BY_POSTS_SQL,
    "top_posts_by_views": TOP_POSTS_BY_VIEWS_SQL,
    "extreme_sentiment_tags": EXTREME_SENTIMENT_TAGS_SQL,
    "tag_sentiment_summary": TAG_SENTIMENT_SUMMARY_SQL,
    "sentiment_by_location": SENTIMENT_BY_LOCATION_SQL,
    "author_sentiment": AUTHOR_SENTIMENT_SQL,
    "post_comment_sentiment": POST_COMMENT_SENTIMENT_SQL,
    "unmatched_authors": UNMATCHED_AUTHORS_SQL,
    "sentiment_by_post_type": SENTIMENT_BY_POST_TYPE_SQL,
    "question_answer_sentiment": QUESTION_ANSWER_SENTIMENT_SQL,
    "current_posts": CURRENT_POSTS_SQL,
    "stream_to_csv": STREAM_TO_CSV_SQL,
    "stream_sentiment_trend": STREAM_SENTIMENT_TREND_SQL,
    "stream_heated_threads": STREAM_HEATED_THREADS_SQL,
    "stream_first_answers": STREAM_FIRST_ANSWERS_SQL,
    "discussion_threads": DISCUSSION_THREADS_SQL,
    "incremental_tag_summary": INCREMENTAL_TAG_SUMMARY_SQL,
}
