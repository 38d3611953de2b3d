"""HTML to words, as column expressions.

The recipe keeps what a reader sees and counts words the way the scorer
always has:

1. delete comments, scripts and styles with their content (an unclosed one
   runs to the end of the text);
2. delete inline formatting tags, so ``ni<b>ce</b>`` stays one word;
3. turn every other tag into a space, so block tags separate words;
4. decode the entities pages use, ``&amp;`` last and with or without ``;``;
5. split on white space and ``, ! : ; . ? -`` and drop empty tokens.

Words after ``</head>`` come first, then the words of the head (title and
the like). Everything is built from Spark's regular-expression functions, so
it runs inside whole-stage code generation with no Python on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Comments, scripts and styles with their content; unclosed ones run to the end.
# The shared '<' is factored out of the alternation so that the regex engine
# rejects most positions with one character test (about 3x faster).
HIDDEN_CONTENT = (
    r"(?is)<(?:!--.*?(?:-->|\z)"
    r"|script\b[^>]*>.*?(?:</script\s*>|\z)"
    r"|style\b[^>]*>.*?(?:</style\s*>|\z))"
)

# A script or style tag that never ends is text up to the next comment. Taking it as a
# whole keeps each further '<script' in it from searching the rest of the page again.
ENDLESS_TAG = r"|(<s(?:cript|tyle)\b(?:(?!<!--)[^>])*+)"

# Inline tags that do not separate words.
INLINE_TAG = (
    r"(?i)</?(?:a|b|i|u|em|strong|span|font|small|big|sub|sup|code|abbr|cite|mark)"
    r"(?:\s[^>]*)?>"
)

# Any other tag: '<' then a letter, '/' or '!', through the next '>'.
OTHER_TAG = r"<[A-Za-z/!][^>]*>"

# Entities decoded in text, in this order; '&amp' goes last, semicolon optional.
TEXT_ENTITIES = [
    ("&quot;", '"'),
    ("&lt;", "<"),
    ("&gt;", ">"),
    ("&copy;", "©"),
    ("&middot;", "·"),
    ("&nbsp;", " "),
]
AMP_ENTITY = r"&amp;?"

# Word separators: space, tab, LF, VT, FF, CR and , ! : ; . ? -
WORD_SEPARATORS = r"[ \t\n\x0B\f\r,!:;.?\-]+"

HEAD_END = r"(?i)</head>"
HEAD_END_LENGTH = len("</head>")


def decode_text_entities(text: Column) -> Column:
    for entity, char in TEXT_ENTITIES:
        text = F.replace(text, F.lit(entity), F.lit(char))
    return F.regexp_replace(text, AMP_ENTITY, "&")


def without_hidden(html: Column) -> Column:
    """A whole page without comments, scripts and styles.

    This comes before the page is split at ``</head>``, since hidden content may
    hold that tag as text.
    """
    return F.regexp_replace(html, HIDDEN_CONTENT + ENDLESS_TAG, "$1")


def _replace_tags(html: Column, tag: str, replacement: str) -> Column:
    """``html`` with every match of ``tag`` replaced, in time linear in its length.

    Text after the last '>' holds no tag and is set aside, or each '<' in it would be
    followed to the end of the page.
    """

    def replace(text: Column) -> Column:
        rest = F.substring_index(text, ">", -1)
        tagged = text.substr(F.lit(1), F.length(text) - F.length(rest))
        return F.concat(F.regexp_replace(tagged, tag, replacement), rest)

    return F.get(F.transform(F.array(html), replace), F.lit(0))


def visible_text(html: Column) -> Column:
    """The visible text of markup without hidden content."""
    return decode_text_entities(_replace_tags(_replace_tags(html, INLINE_TAG, ""), OTHER_TAG, " "))


def split_words(text: Column) -> Column:
    """Split visible text into words, dropping empty tokens."""
    return F.array_remove(F.split(text, WORD_SEPARATORS), "")


def head_end(html: Column) -> Column:
    """1-based position of the first ``</head>``, 0 when there is none."""
    return F.regexp_instr(html, F.lit(HEAD_END))


def body_part(html: Column) -> Column:
    """Markup after the first ``</head>``; the whole page when there is none."""
    pos = head_end(html)
    return F.when(pos > 0, html.substr(pos + HEAD_END_LENGTH, F.lit(2**31 - 1))).otherwise(html)


def head_part(html: Column) -> Column:
    """Markup before the first ``</head>``; empty when there is none."""
    pos = head_end(html)
    return F.when(pos > 0, html.substr(F.lit(1), pos - 1)).otherwise(F.lit(""))


def page_words(html: Column) -> Column:
    """Words of a page, body words before head words; empty for null or ''."""
    def parts(page: Column) -> Column:
        return F.concat(split_words(visible_text(body_part(page))), split_words(visible_text(head_part(page))))

    # The lambda binds the page without hidden content, so that it is made once for both parts.
    words = F.transform(F.array(without_hidden(html)), parts)
    return F.coalesce(F.get(words, F.lit(0)), F.array().cast("array<string>"))


def _visible_text_sql(part: str) -> str:
    text = part
    for pattern, repl in ((HIDDEN_CONTENT, ""), (INLINE_TAG, ""), (OTHER_TAG, " ")):
        text = f"regexp_replace({text}, '{pattern}', '{repl}', 'g')"
    for entity, char in TEXT_ENTITIES:
        text = f"replace({text}, '{entity}', '{char}')"
    return f"regexp_replace({text}, '{AMP_ENTITY}', '&', 'g')"


def _split_words_sql(text: str) -> str:
    return f"list_filter(string_split_regex({text}, '{WORD_SEPARATORS}'), lambda w: w <> '')"


def page_words_sql(html: str) -> str:
    """The same words as ``page_words``, as a DuckDB expression over column ``html``."""
    head = f"regexp_extract({html}, '(?is)^(.*?)</head>', 1)"
    body = f"regexp_replace({html}, '(?is)^.*?</head>', '')"
    words = f"list_concat({_split_words_sql(_visible_text_sql(body))}, {_split_words_sql(_visible_text_sql(head))})"
    return f"coalesce({words}, []::VARCHAR[])"
