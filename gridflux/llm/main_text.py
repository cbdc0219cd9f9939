"""Main text of web pages from a graphical model over their element tree.

Every block element is a node that is content or not.  A node has a potential from its own
features, and each parent-child pair one for carrying the same label.  Sum-product messages
up and down the tree give exact marginals; text whose block is more likely content stays.
The weights start from a prior that names common page furniture, and are trained on pages
that mark their article themselves.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape
from math import exp, log1p

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridflux.llm.common import bounded_sample, map_texts
from gridflux.sources.tables import read_table

TOKEN = re.compile(r"""<!--.*?(?:-->|$)|<[!?][^>]*>?|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>"""
                   r"|<(/?)([a-zA-Z][^\s/>]*)([^>]*)>", re.DOTALL)
#: A comment or declaration, which takes the rest of the page if nothing ends it.
DECLARED = re.compile(r"<[!?]")
#: Elements whose content is never text of the page.
RAW = frozenset("script style noscript template textarea title svg math iframe object select".split())
#: Elements that do not interrupt a block of text.
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img input ins kbd label "
                   "mark meter output picture progress q ruby rt rp s samp small source span strike "
                   "strong sub sup time tt u var wbr br".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that an opening tag of the same family ends, up to the given container.
IMPLIED = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
           "tr": ({"tr", "td", "th"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}),
           "th": ({"td", "th"}, {"tr", "table"}), "option": ({"option"}, {"select"})}
FURNITURE = frozenset("nav footer aside form button dialog menu header fieldset".split())
#: Words in class, id and role values that name page furniture.
NAMES = re.compile(r"(?:^|[^a-z])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|nav\w*|menu|breadcrumbs?|"
                   r"head(?:er)?|foot(?:er)?|side(?:bar)?|comments?|respond|repl(?:y|ies)|disqus|notices?|"
                   r"cookies?|consent|popup|modal|alert|share|social|related|recommend\w*|subscribe|"
                   r"newsletter|login|search|widget|pagination|copyright|complementary|contentinfo|"
                   r"banner|navigation)(?:$|[^a-z])", re.IGNORECASE)
NAMED = re.compile(r"""(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.IGNORECASE)
HIDDEN = re.compile(r"""(?:^|\s)hidden(?:$|[\s=])|display\s*:\s*none|aria-hidden\s*=\s*["']?true""", re.IGNORECASE)
#: Features and their prior weights.
PRIOR = {"bias": -0.5, "article": 4.0, "furniture": -6.0, "named": -6.0, "hidden": -6.0, "within": -6.0,
         "paragraph": 1.0,
         "heading": 0.5, "list": -0.3, "long": 1.0,
         "links": -2.5, "sentences": 0.5, "agree": 1.5}


@dataclass
class Node:
    """A block element: its parent's index, features, and the parts of text it holds."""

    parent: int
    tag: str
    features: list[str]
    chars: int = 0
    linked: int = 0
    stops: int = 0


def parse(html: str) -> tuple[list[Node], list[tuple[int, str]]]:
    """The page's block elements in document order, and its blocks as (node, text).

    Time grows with the length of the page, also where tags are never ended or closed.
    """
    nodes, blocks = [Node(-1, "", [])], []
    stack: list[tuple[str, int]] = [("", 0)]
    pending: list[str] = []
    opened: Counter[str] = Counter()
    at, links = 0, 0
    last = html.rfind(">") + 1  # no tag ends behind it
    rest = DECLARED.search(html, last)
    end = rest.start() if rest else len(html)

    def flush() -> None:
        if pending:
            if text := " ".join(unescape("".join(pending)).split()):
                node = nodes[stack[-1][1]]
                node.chars += len(text)
                node.stops += text.count(".") + text.count(",")
                blocks.append((stack[-1][1], text))
            pending.clear()

    def close(depth: int) -> None:
        nonlocal links
        if any(tag not in INLINE for tag, _ in stack[depth:]):
            flush()
        links -= sum(tag == "a" for tag, _ in stack[depth:])
        opened.subtract(tag for tag, _ in stack[depth:])
        del stack[depth:]

    while at < end:
        m = TOKEN.search(html, at) if at < last else None
        piece = html[at:m.start() if m else end]
        if piece:
            pending.append(piece)
            if links:
                nodes[stack[-1][1]].linked += len(piece.strip())
        if not m:
            break
        at = m.end()
        tag = (m[2] or m[5] or "").lower()
        if not tag:
            continue
        if m[1] or m[4]:
            if opened[tag]:
                close(next(k for k in range(len(stack) - 1, 0, -1) if stack[k][0] == tag))
            elif tag not in INLINE:
                flush()
            continue
        given = m[3] if m[2] else m[6]
        if tag in RAW:
            if not given.endswith("/"):
                ended = re.compile(f"</{tag}\\s*>", re.IGNORECASE).search(html, at)
                at = ended.end() if ended else end
            continue
        if tag in INLINE:
            if tag == "br":
                pending.append(" ")
            elif tag not in VOID:
                stack.append((tag, stack[-1][1]))
                opened[tag] += 1
                links += tag == "a"
            continue
        same, within = IMPLIED.get(tag, ({"p"}, set()))
        for k in range(len(stack) - 1, 0, -1) if any(map(opened.__getitem__, same)) else ():
            if stack[k][0] in same:
                close(k)
                break
            if stack[k][0] in within or not within and stack[k][0] not in INLINE:
                break
        flush()
        if tag in VOID:
            continue
        features = ["bias"]
        if tag in FURNITURE:
            features.append("furniture")
        if given and any(NAMES.search(v) for v in NAMED.findall(given)):
            features.append("named")
        if given and HIDDEN.search(given):
            features.append("hidden")
        parent = stack[-1][1]
        if tag in ("article", "main"):
            features.append("article")
        elif {"furniture", "named", "hidden", "within"} & set(nodes[parent].features):
            features.append("within")
        if tag in ("p", "blockquote", "pre"):
            features.append("paragraph")
        elif tag[0] == "h" and tag[1:].isdigit():
            features.append("heading")
        elif tag in ("li", "ul", "ol", "td"):
            features.append("list")
        stack.append((tag, len(nodes)))
        opened[tag] += 1
        nodes.append(Node(parent, tag, features))
    flush()
    for node in nodes:
        if node.chars:
            node.features += (["long"] if node.chars > 80 else []) + (
                ["links"] if 2 * node.linked > node.chars else []) + (
                ["sentences"] if node.stops > 1 else [])
    return nodes, blocks


def softplus(x: float) -> float:
    return max(x, 0.0) + log1p(exp(-abs(x)))


def passed(odds: float, agree: float) -> float:
    """The message that a neighbour with these log-odds sends over an edge that favours
    equal labels by ``agree``."""
    return softplus(odds + agree) - agree - softplus(odds - agree)


def beliefs(nodes: list[Node], weights: dict[str, float]) -> tuple[list[float], list[float]]:
    """Log-odds of content for each node, and the probability that it agrees with its parent."""
    agree = weights["agree"]
    own = [sum(map(weights.__getitem__, n.features)) for n in nodes]
    up, total = [0.0] * len(nodes), own[:]
    for k in range(len(nodes) - 1, 0, -1):  # children follow their parents
        up[k] = passed(total[k], agree)
        total[nodes[k].parent] += up[k]
    same = [1.0] * len(nodes)
    for k in range(1, len(nodes)):
        above, below = total[nodes[k].parent] - up[k], total[k]
        both = [agree, agree + above + below, above, below]
        most = max(both)
        parts = [exp(x - most) for x in both]
        same[k] = (parts[0] + parts[1]) / sum(parts)
        total[k] += passed(above, agree)
    return total, same


def train_weights(pages: list[str], passes: int = 6, rate: float = 0.02) -> dict[str, float]:
    """Fit the weights to pages with exactly one article or main element.

    Inside it, a node is content unless it or an ancestor there is page furniture.  Every
    other pass hides the article mark, so that the other features learn to do without it.
    A quadratic penalty holds weights near the prior where the pages say nothing.
    """
    weights, labelled = dict(PRIOR), []
    for html in pages:
        nodes, _ = parse(html)
        if sum("article" in n.features for n in nodes) == 1:
            labels = [False] * len(nodes)
            for k, n in enumerate(nodes[1:], 1):
                labels[k] = ("article" in n.features or labels[n.parent]) and not (
                    {"furniture", "named", "hidden"} & set(n.features))
            labelled.append((nodes, labels))
    for step in range(passes):
        for nodes, labels in labelled:
            shown = {**weights, "article": weights["article"] if step % 2 else 0.0}
            total, same = beliefs(nodes, shown)
            change = {k: 0.02 * (PRIOR[k] - w) for k, w in weights.items()}
            for k in range(1, len(nodes)):
                off = labels[k] - 1 / (1 + exp(-max(-30.0, min(30.0, total[k]))))
                for f in nodes[k].features:
                    change[f] += off
                change["agree"] += (labels[k] == labels[nodes[k].parent]) - same[k]
            for k, c in change.items():
                if step % 2 or k != "article":
                    weights[k] += rate * c
    return weights


def main_text(html: str, weights: dict[str, float]) -> str:
    """Blocks that are more likely content than not, one per line."""
    nodes, blocks = parse(html)
    total, _ = beliefs(nodes, weights)
    return "\n".join(text for node, text in blocks if total[node] > 0)


def extract_text(pages: DataFrame, weights: dict[str, float]) -> DataFrame:
    """(page_id, url, text, n_chars) for every row, from its whole html.

    References are decoded and white space inside a block becomes one space.  A null or
    empty page, and one without content, has an empty text.
    """

    def rows(ids: list[int], urls: list[str], batch: list[str]) -> dict[str, list]:
        made = [main_text(h, weights) for h in batch]
        return {"page_id": ids, "url": urls, "text": made, "n_chars": [len(t) for t in made]}

    return map_texts(pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html")),
                     rows, "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, base: str, sample: int = 200) -> DataFrame:
    """Extract the main text of all ``pages``, with weights fitted to at most ``sample`` of them."""
    pages = read_table(spark, base, "pages")
    some = bounded_sample(pages.where("length(html) > 0"), sample, "page_id")
    return extract_text(pages, train_weights([r.html for r in some.select("html").collect()]))
