"""Extract product titles from HTML. Uses a pandas UDF because Spark built-ins cannot parse nested tags."""

from __future__ import annotations

import re
import sys
from collections import defaultdict
from html import unescape

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf

from tillstar.functions.text import WHITE_SPACE

# Title extraction rules, numbered in priority order.
(
    OG_TITLE,
    META_TITLE,
    PAGE_TITLE_CLASS,
    PRODUCT_NAME_CLASS,
    HEADING,
    ITEM_NAME,
    TITLE_ELEMENT,
) = range(1, 8)

# HTML elements that never have content, and those whose content is not markup.
VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_ENDS = {
    name: re.compile(rf"</{name}[\s/>]|\Z", re.IGNORECASE)
    for name in ("script", "style")
}

# Matches a comment, tag or declaration. Each may be truncated at end of input, which avoids backtracking.
_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <(/?)([A-Za-z][^\s/>]*) ((?:[^>=]+ | =\s*(?:"[^"]*"?|'[^']*'?)?)*) (>?)
      | <[!?/][^>]*>?
      | \Z""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_ATTRIBUTE_PREFILTER = re.compile("title|name|&")
_SPACES = re.compile(f"[{WHITE_SPACE}]+")


def page_title(html: Column | str) -> Column:
    """Return a struct of ``title`` and ``rule_no``. The module is pickled by value, so workers need not install it."""
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    return pandas_udf(_find_titles, "title string, rule_no int")(html)


def find_title(html: str | None) -> tuple[str | None, int | None]:
    """Return the highest-priority non-empty title and its rule number. Never raises on malformed HTML."""
    text_by_rule = _collect_text_by_rule(html or "")
    for rule in sorted(text_by_rule):
        if title := _SPACES.sub(" ", " ".join(text_by_rule[rule])).strip(" "):
            return title, rule
    return None, None


def _find_titles(pages: pd.Series) -> pd.DataFrame:
    return pd.DataFrame(
        map(find_title, pages), columns=["title", "rule_no"], dtype=object
    )


def _collect_text_by_rule(html: str) -> dict[int, list[str]]:
    """Collect text fragments per rule in one pass, using a stack of open elements and their active rules."""
    text_by_rule = defaultdict(list)
    depth_by_tag = defaultdict(int)
    open_elements, position = [("", frozenset())], 0
    while position < len(html):
        markup = _MARKUP.search(html, position)
        active_rules = open_elements[-1][1]
        for rule in active_rules:
            text_by_rule[rule].append(_decode_entities(html[position : markup.start()]))
        position = markup.end()
        is_end_tag, tag, attribute_text, is_complete = markup.groups()
        if not is_complete:
            continue
        tag = tag.lower()
        if is_end_tag:
            closed_tag = None
            while depth_by_tag[tag] and closed_tag != tag:
                closed_tag, _ = open_elements.pop()
                depth_by_tag[closed_tag] -= 1
        elif tag == "meta":
            attributes = _parse_attributes(attribute_text)
            for rule, key, value in (
                (OG_TITLE, "property", "og:title"),
                (META_TITLE, "name", "title"),
            ):
                if attributes.get(key) == value:
                    text_by_rule[rule].append(attributes.get("content", ""))
        elif tag not in VOID_ELEMENTS and not f" {attribute_text}".endswith(
            (" /", '"/', "'/")
        ):
            open_elements.append(
                (
                    tag,
                    active_rules.union(
                        _match_element_rules(tag, _parse_attributes(attribute_text))
                    ),
                )
            )
            depth_by_tag[tag] += 1
            if tag in _RAW_TEXT_ENDS:
                start = position
                position = _RAW_TEXT_ENDS[tag].search(html, position).start()
                for rule in open_elements[-1][1]:
                    text_by_rule[rule].append(html[start:position])
    return text_by_rule


def _parse_attributes(attribute_text: str) -> dict[str, str]:
    """Parse a tag's attributes, keeping the first of any duplicates. Return an empty dict if no rule could match."""
    if not _ATTRIBUTE_PREFILTER.search(attribute_text):
        return {}
    return {
        name.lower(): _decode_entities("".join(value))
        for name, *value in reversed(_ATTRIBUTE.findall(attribute_text))
    }


def _match_element_rules(tag: str, attributes: dict[str, str]) -> list[int]:
    rules = [HEADING] if tag == "h1" else [TITLE_ELEMENT] if tag == "title" else []
    if "page-title" in attributes.get("class", ""):
        rules.append(PAGE_TITLE_CLASS)
    if "product-name" in attributes.get("class", ""):
        rules.append(PRODUCT_NAME_CLASS)
    if attributes.get("itemprop") == "name":
        rules.append(ITEM_NAME)
    return rules


def _decode_entities(text: str) -> str:
    try:
        return unescape(text)
    except ValueError:
        # A numeric character reference with thousands of digits exceeds Python's int conversion limit.
        return text
