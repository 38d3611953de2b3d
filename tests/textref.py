"""A plain-Python statement of the page-word rules, used as a brute-force check."""

import re
from html.parser import HTMLParser

HIDDEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<script\b[^>]*>.*?(?:</script\s*>|\Z)|<style\b[^>]*>.*?(?:</style\s*>|\Z)",
    re.I | re.S,
)
INLINE = re.compile(r"</?(?:a|b|i|u|em|strong|span|font|small|big|sub|sup|code|abbr|cite|mark)(?:\s[^>]*)?>", re.I)
OTHER = re.compile(r"<[A-Za-z/!][^>]*>")
SEP = re.compile(r"[ \t\n\x0b\f\r,!:;.?\-]+")
ENTITIES = [("&quot;", '"'), ("&lt;", "<"), ("&gt;", ">"), ("&copy;", "©"), ("&middot;", "·"), ("&nbsp;", " ")]


def visible(html):
    t = INLINE.sub("", html)
    t = OTHER.sub(" ", t)
    for e, c in ENTITIES:
        t = t.replace(e, c)
    return re.sub(r"&amp;?", "&", t)


def words(html):
    if html is None:
        return []
    html = HIDDEN.sub("", html)
    m = re.search(r"</head>", html, re.I)
    head, body = (html[: m.start()], html[m.end():]) if m else ("", html)
    return [w for w in SEP.split(visible(body)) if w] + [w for w in SEP.split(visible(head)) if w]


def country(query):
    return query.replace("travel in", "").strip("".join(chr(i) for i in range(0x21)))


class BodyLinks(HTMLParser):
    """Collects the href values of start tags after the first <body>."""

    def __init__(self):
        super().__init__()
        self.inside, self.found = False, []

    def handle_starttag(self, tag, attrs):
        if self.inside:
            self.found += [v or "" for k, v in attrs if k == "href"][:1]
        self.inside = self.inside or tag == "body"


def hrefs(html):
    """href values of body elements outside comments and scripts, decoded."""
    parser = BodyLinks()
    parser.feed(html)
    parser.close()
    return parser.found


def kept_links(html):
    out = []
    for h in hrefs(html):
        m = re.match(r"/url\?q=(.*)&sa=", h)
        if not m or "google" in m.group(1):
            continue
        t = m.group(1)
        if re.match(r"https?://", t) and not re.search(r"[ \t\n\x0b\f\r]", t):
            out.append(t)
    return out
