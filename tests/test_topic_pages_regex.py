"""Topic-page extraction against regular expressions over the stored pages."""

import html as h
import os
import re

import pandas as pd
import pytest

from inkline.sources.html import topic_fields

OPEN = r'<(\w+)(?:\s[^>]*)?\sclass="{cls}"[^>]*>'


def element_text(page, cls):
    m = re.search(OPEN.format(cls=re.escape(cls)), page)
    if not m:
        return None
    tag, depth, i = m.group(1), 1, m.end()
    for t in re.finditer(rf"<(/?){tag}\b[^>]*>", page[i:]):
        depth += -1 if t.group(1) else 1
        if depth == 0:
            inner = page[i:i + t.start()]
            return h.unescape(re.sub(r"<[^>]*>", "", inner)).strip()
    return h.unescape(re.sub(r"<[^>]*>", "", page[i:])).strip()


def regex_fields(page):
    if page is None:
        return None, None, "no_time"
    time_str = None
    m = re.search(OPEN.format(cls="topic-doc"), page)
    if m:
        h3 = re.match(r"\s*<h3[^>]*>(.*?)</h3>", page[m.end():], re.S)
        if h3:
            spans = re.findall(r"<span[^>]*>([^<]*)", h3.group(1))
            if len(spans) >= 2:
                time_str = h.unescape(spans[1]).strip()
    detail = element_text(page, "topic-content")
    if detail is None:
        detail = element_text(page, "link-rec")
    if time_str is None:
        return None, detail, "no_time"
    if detail is None:
        return time_str, None, "no_detail"
    return time_str, detail, None


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_topic_fields_agree_with_regex(scale):
    pages = pd.read_parquet(os.path.join(os.environ["TEST_DATA_DIR"], scale, "topic_pages.parquet"))
    for page in pages["html"].tolist():
        assert topic_fields(page) == regex_fields(page)
