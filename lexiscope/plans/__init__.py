"""Jobs over a folder of stored tables: each takes (spark, root) and returns a DataFrame.

``root`` holds one ``<name>.parquet`` per table (crawled_pages, lexicon,
page_messages, score_messages, score_cells, coordinate_lines,
search_phrases, result_pages, web_fetches). Jobs that write use a fresh
folder under the session's ``spark.checkpoint.dir``.
"""
