"""Reference title extraction for verifying the UDF, using a full element tree from the standard library's parser."""

from html.parser import HTMLParser
from xml.etree.ElementTree import Element, SubElement

from tillstar.functions.html_titles import VOID_ELEMENTS

TEXT_RULES = (
    lambda element: "page-title" in element.get("class", ""),
    lambda element: "product-name" in element.get("class", ""),
    lambda element: element.tag == "h1",
    lambda element: element.get("itemprop") == "name",
    lambda element: element.tag == "title",
)


class TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.path = [Element("page")]

    def handle_starttag(self, tag, attrs):
        element = SubElement(
            self.path[-1], tag, {name: value or "" for name, value in reversed(attrs)}
        )
        if tag not in VOID_ELEMENTS:
            self.path.append(element)

    def handle_endtag(self, tag):
        depths = [
            depth for depth, element in enumerate(self.path) if element.tag == tag
        ]
        if depths:
            del self.path[depths[-1] :]

    def handle_data(self, data):
        SubElement(self.path[-1], "text").text = data


def title_of(html):
    """Return the page title and the number of the matching rule. Assumes the text has no unescaped ``<``."""
    builder = TreeBuilder()
    builder.feed(f"{html or ''} ")
    root = builder.path[0]
    candidates = [
        [
            meta.get("content", "")
            for meta in root.iter("meta")
            if meta.get(key) == value
        ]
        for key, value in (("property", "og:title"), ("name", "title"))
    ]
    for predicate in TEXT_RULES:
        matched_nodes = {
            node
            for element in filter(predicate, root.iter())
            for node in element.iter("text")
        }
        candidates.append(
            [node.text for node in root.iter("text") if node in matched_nodes]
        )
    titles = (" ".join(" ".join(fragments).split()) for fragments in candidates)
    return next(
        ((title, rule) for rule, title in enumerate(titles, start=1) if title),
        (None, None),
    )
