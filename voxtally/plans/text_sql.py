"""DuckDB SQL stating what the text-file jobs return."""

TOKENIZE_LINES_SQL = "SELECT unnest(string_split(value, ' ')) AS word FROM text_lines"

COUNT_WORDS_SQL = f"SELECT word, count(*) AS count FROM ({TOKENIZE_LINES_SQL}) w GROUP BY word"
