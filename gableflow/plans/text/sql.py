"""DuckDB reference queries used to independently verify the text query results."""

_DOCUMENT_WORDS = r"(SELECT lang, source, unnest(regexp_extract_all(text, '[^ \n\r]+')) AS word FROM documents)"

ARTICLE_LINES = "SELECT line FROM article_lines"

LINE_TOKENS = """
SELECT file_id, line_no, (generate_subscripts(tokens, 1) - 1)::INTEGER AS token_no, unnest(tokens) AS token
FROM (SELECT *, string_split(rtrim(line, ' '), ' ') AS tokens
      FROM article_lines WHERE NOT regexp_full_match(line, ' +'))
"""

TOKEN_COUNTS = (
    f"SELECT token AS word, count(*) AS occurrences FROM ({LINE_TOKENS}) GROUP BY token"
)

TOP_TOKENS = f"""
SELECT row_number() OVER (ORDER BY occurrences DESC, word DESC)::INTEGER AS word_rank, word, occurrences
FROM ({TOKEN_COUNTS}) QUALIFY word_rank <= 10
"""

DOCUMENT_WORD_COUNTS = (
    f"SELECT word, count(*) AS occurrences FROM {_DOCUMENT_WORDS} GROUP BY word"
)

TOP_WORDS_BY_LANGUAGE = f"""
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY count(*) DESC, word DESC)::INTEGER AS word_rank, word,
       count(*) AS occurrences
FROM {_DOCUMENT_WORDS} GROUP BY lang, word QUALIFY word_rank <= 10
"""
