"""Plain Python reference implementations of jobs not expressible in SQL. They share no logic with the library."""

import csv
import io
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser
from urllib.parse import urldefrag, urljoin, urlsplit

import numpy as np

from homeworth.functions.layouts import LABELS
from homeworth.functions.text import MISSING_TOKENS
from homeworth.schema import CATEGORICAL_FEATURES, FIELDS, NUMERIC_FEATURES


@dataclass(eq=False)
class Node:
    tag: str
    attributes: dict
    previous: "Node | None" = None
    content: list = field(default_factory=list)

    def is_a(self, tag: str, css_class: str | None = None) -> bool:
        return self.tag == tag and (
            css_class is None
            or css_class in (self.attributes.get("class") or "").split()
        )

    def find(self, tag: str, css_class: str | None = None) -> Iterator["Node"]:
        for child in self.content:
            if isinstance(child, Node):
                if child.is_a(tag, css_class):
                    yield child
                yield from child.find(tag, css_class)

    def texts(self) -> Iterator[tuple["Node", str]]:
        """Yield ``(parent, text)`` for every descendant text node, in document order."""
        for child in self.content:
            yield from child.texts() if isinstance(child, Node) else [(self, child)]


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.open, self.continues = [Node("", {})], False

    def handle_starttag(self, tag, attrs):
        siblings = [child for child in self.open[-1].content if isinstance(child, Node)]
        node = Node(tag, dict(reversed(attrs)), siblings[-1] if siblings else None)
        self.open[-1].content.append(node)
        self.continues = False
        if tag not in ("br", "hr", "img", "input", "link", "meta"):
            self.open.append(node)

    def handle_endtag(self, tag):
        if any(node.tag == tag for node in self.open):
            self.continues = False
            while self.open.pop().tag != tag:
                pass

    def handle_comment(self, data):
        self.continues = False

    def handle_data(self, data):
        if self.open[-1].tag not in ("script", "style"):
            content = self.open[-1].content
            content.append((content.pop() if self.continues else "") + data)
            self.continues = True


def parse_page(html: str | None) -> Node:
    builder = _TreeBuilder()
    # Escape "&region_id=", or Python's parser would decode its "&reg" prefix as the registered trademark entity.
    builder.feed(
        re.sub(r"</?[A-Za-z!][^>]*$", "", html or "").replace(
            "&region_id", "&amp;region_id"
        )
    )
    builder.close()
    return builder.open[0]


def extract_page_cards(html: str | None) -> list[dict]:
    page, cards = parse_page(html), []
    for layout in ("top", "vip"):
        for card_number, card in enumerate(page.find("div", f"list{layout}-params"), 1):
            field_nodes = {
                name: set(_find_field_nodes(card, layout, name)) for name in FIELDS
            }
            field_texts = {
                name: [text for node, text in card.texts() if node in field_nodes[name]]
                for name in FIELDS
            }
            fields = {
                name: texts[0].strip() if texts else ""
                for name, texts in field_texts.items()
            }
            cards.append({"layout": layout, "card_number": card_number, **fields})
    return cards


def _find_field_nodes(card: Node, layout: str, field_name: str) -> Iterator[Node]:
    if field_name == "location":
        for address in card.find("div", f"list{layout}-item-address"):
            yield from address.find("i")
    elif layout == "top":
        for cell in card.find("div", "ads-params-cell"):
            title = cell.previous
            if title and title.is_a("div", "ads-param-title"):
                if f"{LABELS[field_name]}:" in "".join(
                    text for _, text in title.texts()
                ):
                    yield from (
                        node
                        for span in cell.find("span", "ads-params-single")
                        for node, _ in span.texts()
                    )
    else:
        for span in card.find("span", "ads-params-multi"):
            if span.attributes.get("title") == LABELS[field_name]:
                nowrap_spans = [
                    n
                    for n in span.find("span")
                    if "white-space: nowrap" in (n.attributes.get("style") or "")
                ]
                yield from nowrap_spans if field_name == "price" else [span]


def filter_successful_pages(pages: list[dict]) -> list[dict]:
    return [page for page in pages if 200 <= (page.get("http_status") or 0) <= 299]


def extract_all_cards(pages: list[dict]) -> list[dict]:
    return [
        {"page_id": page["page_id"], **card}
        for page in filter_successful_pages(pages)
        for card in extract_page_cards(page.get("html"))
    ]


def next_url(page: dict) -> str | None:
    links = (link.attributes for link in parse_page(page.get("html")).find("a"))
    href = next(
        (
            link["href"]
            for link in links
            if "href" in link and link.get("rel") == "next"
        ),
        None,
    )
    return (
        urldefrag(urljoin(page["url"], href.strip())).url
        if href and href.strip()
        else None
    )


def compute_crawl_steps(crawls: list[dict], pages: list[dict]) -> list[dict]:
    latest_first = sorted(
        filter_successful_pages(pages),
        key=lambda page: (page["fetched_at"], page["page_id"]),
        reverse=True,
    )
    unvisited = {(page["crawl_id"], page["url"]): page for page in latest_first}
    steps = []
    for crawl in crawls:
        url = f"{crawl['base_url']}?region_id={crawl['region_id']}&location_ids={crawl['location_ids']}"
        step = 0
        domain_suffix = f".{urlsplit(url).hostname}"
        while (
            url
            and f".{urlsplit(url).hostname}".endswith(domain_suffix)
            and (crawl["crawl_id"], url) in unvisited
        ):
            page, step = unvisited.pop((crawl["crawl_id"], url)), step + 1
            steps.append(
                {
                    "crawl_id": crawl["crawl_id"],
                    "step": step,
                    "page_id": page["page_id"],
                    "url": url,
                }
            )
            url = next_url(page)
    return steps


def parse_csv_records(content: str) -> list[list[str]]:
    return [
        record
        for record in csv.reader(
            io.StringIO(content.removeprefix("\ufeff"), newline="")
        )
        if record
    ]


def parse_feed_listings(content: str) -> list[dict]:
    header, *records = parse_csv_records(content) or [[]]
    valid_rows = [
        dict(zip(header, record))
        for record in records
        if len(record) <= len(header) and {*FIELDS} <= {*header}
    ]
    return [
        {
            name: None if row.get(name) in MISSING_TOKENS else row.get(name)
            for name in FIELDS
        }
        for row in valid_rows
    ]


def build_feed_report(content: str) -> dict:
    header, *records = parse_csv_records(content) or [[]]
    missing_columns = [name for name in FIELDS if name not in header]
    return {
        "verdict": "empty" if not header else "bad_header" if missing_columns else "ok",
        "missing_columns": ",".join(missing_columns),
        "record_count": len(records),
        "short_records": sum(len(record) < len(header) for record in records),
        "long_records": sum(len(record) > len(header) for record in records),
    }


def clean(raw: dict) -> dict:
    fields = {
        name: "" if raw.get(name) in (None, *MISSING_TOKENS) else raw[name]
        for name in FIELDS
    }

    def extract_bigint(pattern: str, text: str) -> int | None:
        match = re.search(pattern, text)
        is_parsable = match and match[0].isascii() and len(match[0].lstrip("-0")) < 20
        return (
            int(match[0]) if is_parsable and -(2**63) <= int(match[0]) < 2**63 else None
        )

    return {
        **raw,
        "location": fields["location"].split(",")[0].strip() or None,
        "price": extract_bigint(r"\d+", re.sub("[^0-9]", "", fields["price"])),
        "property_type": next(iter(fields["property_type"].split()), None),
        "size": extract_bigint(r"\d+", fields["size"]),
        "construction_type": fields["construction_type"] or None,
        "year_built": extract_bigint(r"\d{4}", fields["year_built"]),
        "floor_number": (
            0
            if fields["floor_number"] == "Партер"
            else extract_bigint(r"-?\d+", fields["floor_number"])
        ),
        "floor_type": fields["floor_type"] or None,
    }


def fences(values) -> tuple[float, float]:
    q1, q3 = np.quantile(np.array(values, float), [0.25, 0.75])
    return q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)


def predict_price(
    intercept: float, slots: list[dict], nodes: list[dict], listing: dict
) -> float:
    def encode_feature(slot: dict) -> float:
        if slot.get("category") is not None:
            category = listing.get(slot["feature"]) or "Unknown"
            return float(
                slot["feature"] in CATEGORICAL_FEATURES and category == slot["category"]
            )
        value = (
            slot.get("fill_value")
            if listing.get(slot["feature"]) is None
            else listing[slot["feature"]]
        )
        can_standardise = (
            slot["feature"] in NUMERIC_FEATURES
            and None not in (value, slot.get("mean"))
            and slot.get("scale")
        )
        return (value - slot["mean"]) / slot["scale"] if can_standardise else 0.0

    feature_values = {slot["slot"]: encode_feature(slot) for slot in slots}
    nodes_by_key = {(n["tree"], n["node"]): n for n in nodes}

    def predict_tree(tree_id: int, node_id: int) -> float:
        node = nodes_by_key.get((tree_id, node_id), {})
        if node.get("leaf_value") is not None or node.get("slot") not in feature_values:
            return node.get("leaf_value") or 0.0
        goes_left = (
            node.get("threshold") is not None
            and feature_values[node["slot"]] <= node["threshold"]
        )
        return predict_tree(tree_id, 2 * node_id + (not goes_left))

    linear_term = sum(
        (slot.get("weight") or 0.0) * feature_values[slot["slot"]] for slot in slots
    )
    return (
        intercept
        + linear_term
        + sum(
            predict_tree(tree_id, 1)
            for tree_id in sorted({tree_id for tree_id, _ in nodes_by_key})
        )
    )
