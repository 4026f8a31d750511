"""Feature extraction for DOM nodes, and the prior weights used before training."""

import re
from collections import Counter
from itertools import pairwise

from spindlewatch.llm.dom import HEADING_TAGS, Node

# Each feature's contribution to the log-odds that a node is content.
PRIOR_WEIGHTS = {
    "element": 0.0,
    "named_content": 1.0,
    "named_noise": -6.0,
    "densest": 2.0,
    "link_box": -2.5,
    "repeated_record": -3.0,
    "text": -3.0,
    "short": -0.5,
    "long": 1.0,
    "sentence": 0.5,
    "bare": -1.0,
    "heading": 0.5,
    "headline": 12.0,
    "some_links": -1.5,
    "only_links": -7.0,
    "notice_words": -2.5,
    "in_densest": 6.0,
    "in_article": 4.0,
    "in_named_content": 1.0,
    "in_noise": -16.0,
    "in_record": -6.0,
    "after_headline": 4.0,
    "like_densest": 5.0,
}
# Log-odds penalty, by edge kind, when a node's label differs from its parent's.
PRIOR_COUPLINGS = {"text": 4.0, "flow": 3.0, "box": 2.0}

_FLOW_TAGS = HEADING_TAGS | set(
    "blockquote caption dd dl dt figcaption figure li ol p pre tbody th thead tr ul".split()
)
_NOISE_TAGS = frozenset("aside dialog footer form header menu nav".split())
# Keywords in class, id and role attributes that indicate main content or boilerplate.
_CONTENT_NAMES = frozenset("article body content entry main post story text".split())
_NOISE_NAMES = re.compile(
    r"\b(ads?|adsbygoogle|advert\w*|alert|banner|breadcrumbs?|byline|comments?|commentlist"
    r"|complementary|consent|contentinfo|cookies?|copyright|dialog|discussion|disqus|foot|footer"
    r"|gdpr|head|header|legal|login|masthead|menu\w*|meta|modal|nav|navbar|navigation|newsletter"
    r"|notices?|pager|pagination|paywall|popup|promo\w*|rail|recommend\w*|related|replies|reply"
    r"|respond|responses|search|share|sharing|side|sidebar|signup|social|sponsor\w*|subscribe|tags"
    r"|teasers?|toolbar|topbar|trending|widgets?)\b"
)
_NOISE_TITLES = re.compile(
    r"\W*\d*\s*(advertisement|anzeige|(reader )?comments?|comentarios|commentaires|kommentare"
    r"|leave a (comment|reply)|publicidad|publicité|related( \w+)?|replies|responses|sponsored)"
    r"[\W\d]*",
    re.IGNORECASE,
)
_NOTICE_WORDS = re.compile(
    "©|all rights reserved|cookies|privacy policy|sign up|subscribe"
)
# Modifier classes such as "has-sidebar" or "tag-social" describe an element's state, not its role.
_STATE_NAME = re.compile(r"\b(?:category|has|no|tag|with|without)[-_]\S+")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_PROSE_CHARS = 40


class Layout:
    """Subtree aggregates for each node, along with its own and inherited flags."""

    def __init__(self, nodes: list[Node]):
        self.nodes = nodes
        self.chars = self.totals([len(node.text) for node in nodes])
        self.linked = self.totals([len(node.text) * node.link_share for node in nodes])
        self.sizes = self.totals([1] * len(nodes))
        self.first_text = list(range(len(nodes)))
        for index in reversed(range(len(nodes) - 1)):
            if not nodes[index].text:
                self.first_text[index] = self.first_text[index + 1]
        name_words = [node.names and _name_words(node.names) for node in nodes]
        self.named_content = [
            node.tag in ("article", "main")
            or not _CONTENT_NAMES.isdisjoint(words.split())
            for node, words in zip(nodes, name_words)
        ]
        self.named_noise = self._noise(name_words)
        self.in_noise = self.inherited(self.named_noise)

    def totals(self, values: list) -> list:
        for index in range(len(values) - 1, 0, -1):
            values[self.nodes[index].parent] += values[index]
        return values

    def inherited(self, flags: list[bool]) -> list[bool]:
        flags = list(flags)
        for index in range(1, len(flags)):
            flags[index] = flags[index] or flags[self.nodes[index].parent]
        return flags

    def subtree(self, index: int) -> range:
        return range(index, index + self.sizes[index])

    def _noise(self, name_words: list[str]) -> list[bool]:
        """Flag elements marked up as boilerplate, unless they also wrap the article."""
        nodes = self.nodes
        main_counts = self.totals([node.tag == "main" for node in nodes])
        h1_counts = self.totals([node.tag == "h1" for node in nodes])
        in_article = self.inherited([node.tag in ("article", "main") for node in nodes])
        in_titled_article = self.inherited(
            [
                node.tag == "article" and count > 0
                for node, count in zip(nodes, h1_counts)
            ]
        )
        half_non_link_chars = (self.chars[0] - self.linked[0]) / 2
        flags = [False] * len(nodes)
        for index, node in enumerate(nodes):
            if (
                node.tag in ("", "html", "body")
                or not self.chars[index]
                or main_counts[index]
            ):
                continue
            signals = {
                *_NOISE_NAMES.findall(name_words[index]),
                *_NOISE_TAGS.intersection([node.tag]),
            }
            if in_article[index] or self.named_content[index]:
                signals -= {"head", "header"}
            if (
                node.tag == "article"
                and in_titled_article[node.parent]
                and not h1_counts[index]
            ):
                signals.add("comment")
            is_large = self.chars[index] - self.linked[index] > half_non_link_chars
            if node.tag not in _FLOW_TAGS and not h1_counts[index]:
                first_text = nodes[self.first_text[index]].text
                if len(first_text) < _PROSE_CHARS and _NOISE_TITLES.fullmatch(
                    first_text
                ):
                    signals.add("title")
            wraps_article = (
                h1_counts[index]
                and (is_large or node.tag == "article")
                and node.tag != "header"
            )
            flags[index] = bool(signals) and not wraps_article
        return flags


def node_features(nodes: list[Node]) -> list[list[str]]:
    """Return the names of the active features for each node."""
    layout = Layout(nodes)
    is_record = _flag_repeated_records(layout)
    in_record = layout.inherited(is_record)
    titles = _find_titles(layout)
    densest = _find_densest_container(layout, in_record, set(titles))
    densest_range = layout.subtree(densest)
    densest_node = nodes[densest]
    is_distinctive = bool(densest_node.names) or densest_node.tag == "section"
    matches_densest = [is_distinctive and node == densest_node for node in nodes]
    like_densest = layout.inherited(matches_densest)
    body_start = matches_densest.index(True) if is_distinctive else densest
    headline = next(
        (layout.subtree(i) for i in reversed(titles) if i < densest_range.stop),
        range(0),
    )
    in_article = layout.inherited(
        [
            n.tag == "article" and densest in layout.subtree(i)
            for i, n in enumerate(nodes)
        ]
    )
    in_named_content = layout.inherited(layout.named_content)

    def get_element_features(index: int) -> dict[str, bool]:
        return {
            "element": True,
            "named_content": layout.named_content[index],
            "named_noise": layout.named_noise[index],
            "densest": index == densest,
            "link_box": layout.linked[index] > 0.7 * layout.chars[index],
            "repeated_record": is_record[index],
        }

    def get_text_features(index: int, node: Node) -> dict[str, bool]:
        return {
            "text": True,
            "short": len(node.text) < _PROSE_CHARS,
            "long": len(node.text) > 4 * _PROSE_CHARS,
            "sentence": node.text[-1] in ".!?。",
            "bare": nodes[node.parent].tag == "div",
            "heading": nodes[node.parent].tag in HEADING_TAGS,
            "headline": index in headline,
            "some_links": 0.4 < node.link_share <= 0.8,
            "only_links": node.link_share > 0.8,
            "notice_words": _NOTICE_WORDS.search(node.text.lower()) is not None,
            "in_densest": index in densest_range,
            "in_article": in_article[index],
            "in_named_content": in_named_content[index],
            "in_noise": layout.in_noise[index],
            "in_record": in_record[index],
            "after_headline": bool(headline) and headline.stop <= index < body_start,
            "like_densest": like_densest[index] and index not in densest_range,
        }

    features = (
        get_text_features(i, n) if n.text else get_element_features(i)
        for i, n in enumerate(nodes)
    )
    return [[name for name, active in flags.items() if active] for flags in features]


def edge_kind(node: Node) -> str:
    """Return the `PRIOR_COUPLINGS` key for the edge between a node and its parent."""
    return "text" if node.text else "flow" if node.tag in _FLOW_TAGS else "box"


def _name_words(names: str) -> str:
    return " ".join(_NAME_WORD.findall(_STATE_NAME.sub("", names))).lower()


def _find_titles(layout: Layout) -> list[int]:
    """Return the index of every `h1`, falling back to the first `h2`.

    A heading separated from the next one by a menu is treated as the site name and skipped.
    """
    nodes = layout.nodes
    headings = [
        i
        for i, n in enumerate(nodes)
        if n.tag in ("h1", "h2") and not layout.in_noise[i]
    ]

    def is_menu(segment: list[Node]) -> bool:
        link_chars = sum(len(node.text) * node.link_share for node in segment)
        return link_chars > sum(len(node.text) for node in segment) / 2

    site_names = {
        heading
        for heading, next_heading in pairwise(headings)
        if next_heading not in layout.subtree(nodes[heading].parent)
        and is_menu(nodes[layout.subtree(heading).stop : next_heading])
    }
    headings = [index for index in headings if index not in site_names]
    return [index for index in headings if nodes[index].tag == "h1"] or headings[:1]


def _flag_repeated_records(layout: Layout) -> list[bool]:
    """Flag repeated records such as comments and teasers.

    These are siblings with matching markup that start with a link or a short non-heading label.
    """
    nodes, signatures = layout.nodes, {}
    for index, node in enumerate(nodes):
        if node.tag in ("div", "li", "article", "section") and layout.chars[index]:
            first = nodes[layout.first_text[index]]
            is_label = (
                len(first.text) < _PROSE_CHARS
                and nodes[first.parent].tag not in HEADING_TAGS
            )
            if (is_label or first.link_share > 0.8) and layout.chars[index] > len(
                first.text
            ):
                signatures[index] = (node.parent, node.tag, node.names)
    counts = Counter(signatures.values())
    return [counts[signatures.get(index)] > 1 for index in range(len(nodes))]


def _find_densest_container(
    layout: Layout, in_record: list[bool], titles: set[int]
) -> int:
    """Return the index of the container with the most prose in it or its child containers.

    Containers with a title, or a tag or name that indicates content, get a score boost.
    """
    nodes = layout.nodes
    containers = [0] * len(nodes)
    parents = [0] * len(nodes)
    scores = [0.0] * len(nodes)
    boosts = [1.0] * len(nodes)
    for index, node in enumerate(nodes[1:], 1):
        container = containers[index] = (
            containers[node.parent] if edge_kind(node) != "box" else index
        )
        if container == index:
            # A wrapper that adds no text does not count as a nesting level.
            outer = containers[node.parent]
            parents[container] = (
                parents[outer]
                if layout.chars[outer] == layout.chars[container]
                else outer
            )
        if layout.in_noise[index]:
            continue
        if index in titles:
            boosts[container] += 2
        elif container == index:
            boosts[container] += layout.named_content[index] + 2 * (
                node.tag == "article"
            )
        elif node.text:
            prose_score = (
                len(node.text)
                * (1 - node.link_share)
                * (0.25 if in_record[index] else 1)
            )
            prose_score *= 1 if nodes[node.parent].tag in _FLOW_TAGS else 0.5
            scores[container] += prose_score
            if container:
                scores[parents[container]] += prose_score / 2

    def get_boosted_score(index: int) -> float:
        bonus = 2 * _PROSE_CHARS * (boosts[index] - 1)
        return scores[index] and scores[index] * boosts[index] + bonus

    return max(range(len(nodes)), key=get_boosted_score)
