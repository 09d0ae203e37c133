"""Text blocks and folded element trees of web pages, and the matching of such trees.

A tree is ``[label, children]`` with ``children`` keyed by label: siblings with equal labels are one node, so a
list of any length has one place. Labels are an element's name and classes, numbers replaced by ``#``. Only
elements that start a new block are nodes; text inside the others belongs to the block around them.
"""

from __future__ import annotations

import re
from html import unescape

TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']++|"[^"]*"|'[^']*'|["'])*+)>|<[!?/][^>]*>""", re.S)
ATTRIBUTE = re.compile(r"""(class|id|role|hidden|aria-hidden)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+))?""", re.I)
NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
RAW = set("iframe noembed noframes noscript script style textarea title xmp".split())
BLOCKS = set("""address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption
    figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr li main menu nav ol option p pre section summary table tbody
    tfoot thead tr ul""".split())
CLOSED_BY_SAME = {"li": {"ul", "ol", "menu"}, "dt": {"dl"}, "dd": {"dl"}, "tr": {"table"}, "option": {"select"}}
# Elements, and words in classes, ids and roles, that mark menus, adverts, notices, forms and reader comments.
ASIDE_TAGS = set("""aside audio button canvas dialog footer form head iframe math menu nav noscript object script select
    style svg template textarea title video""".split())
ASIDE_WORDS = set("""ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies disqus footer gdpr login menu modal nav navbar navigation newsletter
    notice notices notification pager pagination popup promo promoted promotion recommended related respond search share
    sharing sidebar social sponsor sponsored subscribe subscription toolbar widget widgets""".split())
PAGE_HEADERS = {"header", "masthead"}  # menus and logos, unless inside the article
ROOTS = {"html", "body", "article", "main"}
MAX_DEPTH = 100

Tree = list  # [label, {label: Tree}]


def _marks(attributes: str) -> tuple[set[str], str, bool]:
    """Words of the class, id and role, the classes with numbers replaced, and whether the element is hidden."""
    words, classes, hidden = set(), "", False
    for name, value in ATTRIBUTE.findall(attributes):
        name, value = name.lower(), value.strip("\"'")
        if name in ("hidden", "aria-hidden"):
            hidden |= value.lower() not in ("false", "until-found")
        else:
            words.update(w.lower() for w in NAME_PART.findall(value))
            if name == "class":
                classes = ".".join(sorted(set(re.sub(r"\d+", "#", re.sub(r"[^\w\s-]", "", value)).split())))
    return words, classes, hidden


def page_blocks(html: str) -> tuple[list[tuple[int, str, int, int]], str]:
    """Blocks ``(node, text, link characters, region)`` of a page in order, and its tree in text form.

    Menus, adverts, notices, forms, scripts, comments and the like are left out. The region is 2 inside
    ``main``, 1 inside ``article`` and 0 elsewhere. Elements left open end with their parent.
    """
    root: Tree = ["", {}]
    stack = [("", root, False, False, 0)]  # element, node, left out, in a link, region
    found: list[tuple[Tree, str, int, int]] = []
    pieces: list[str] = []
    links = 0

    def close(count: int) -> None:
        """End all elements above the first ``count``."""
        if any(e[0] in BLOCKS for e in stack[count:]):
            flush()
        del stack[count:]

    def flush() -> None:
        nonlocal pieces, links
        if pieces:
            text = " ".join("".join(pieces).split())
            if text:
                found.append((stack[-1][1], text, links, stack[-1][4]))
            pieces, links = [], 0

    def add(text: str) -> None:
        nonlocal links
        if text and not stack[-1][2]:
            pieces.append(unescape(text))
            links += len(text.strip()) * stack[-1][3]

    at = 0
    while token := TOKEN.search(html, at):
        add(html[at:token.start()])
        at = token.end()
        tag = (token[2] or "").lower()
        if not tag:
            continue
        _, node, out, link, region = stack[-1]
        if token[1]:
            for i in range(len(stack) - 1, 0, -1):
                if stack[i][0] == tag:
                    close(i)
                    break
                if tag not in BLOCKS and stack[i][0] in BLOCKS:
                    break
            continue
        if tag in RAW:
            end = re.compile(rf"</{re.escape(tag)}[^>]*>", re.I).search(html, at)
            at = end.end() if end else len(html)
            continue
        if tag in VOID:
            if tag == "hr":
                flush()
            elif tag == "br" and not out:
                pieces.append(" ")
            continue
        if tag in ("td", "th") and not out:
            pieces.append(" ")
        if tag in BLOCKS:
            for i in range(len(stack) - 1, 0, -1):  # an open paragraph or list item ends here
                if stack[i][0] in ("p", tag) and (stack[i][0] == "p" or tag in CLOSED_BY_SAME):
                    close(i)
                    break
                if stack[i][0] in BLOCKS and (tag not in CLOSED_BY_SAME or stack[i][0] in CLOSED_BY_SAME[tag]):
                    break
            flush()
            _, node, out, link, region = stack[-1]
        words, classes, hidden = _marks(token[3]) if token[3] else (set(), "", False)
        if tag not in ROOTS:
            out = out or hidden or tag in ASIDE_TAGS or not words.isdisjoint(ASIDE_WORDS) or (
                not region and not PAGE_HEADERS.isdisjoint(words | {tag}))
        if tag in BLOCKS and not out and len(stack) < MAX_DEPTH:
            label = f"{tag}.{classes}" if classes else tag
            node = node[1].setdefault(label, [label, {}])
        stack.append((tag, node, out, link or tag == "a", max(region, {"main": 2, "article": 1}.get(tag, 0))))
    add(html[at:])
    flush()
    number = {id(n): i for i, n in enumerate(nodes(root))}
    return [(number[id(n)], text, k, r) for n, text, k, r in found], write_tree(root)


def nodes(tree: Tree) -> list[Tree]:
    """All nodes, parents before their children."""
    return [tree, *(n for child in tree[1].values() for n in nodes(child))]


def write_tree(tree: Tree) -> str:
    return f"{tree[0]}({' '.join(map(write_tree, tree[1].values()))})"


def read_tree(text: str) -> Tree:
    stack: list[Tree] = [["", {}]]
    for label, end in re.findall(r"([^\s()]*)\(|(\))", text):
        if end:
            child = stack.pop()
            key = child[0]
            while key in stack[-1][1]:  # a wrapper can have a label in two places
                key += " "
            stack[-1][1][key] = child
        else:
            stack.append([label, {}])
    return next(iter(stack[0][1].values()))


def matched(a: Tree, b: Tree, known: dict) -> tuple[int, list[tuple[Tree, Tree]]]:
    """Simple tree matching: the size of the largest order-preserving match, and the children that it pairs."""
    if a[0] != b[0]:
        return 0, []
    if (id(a), id(b)) not in known:
        left, right = list(a[1].values()), list(b[1].values())
        best = [[0] * (len(right) + 1) for _ in range(len(left) + 1)]
        gain = [[matched(x, y, known)[0] for y in right] for x in left]
        for i in range(len(left)):
            for j in range(len(right)):
                best[i + 1][j + 1] = max(best[i][j + 1], best[i + 1][j], best[i][j] + gain[i][j])
        pairs, i, j = [], len(left), len(right)
        while i and j:
            if gain[i - 1][j - 1] and best[i][j] == best[i - 1][j - 1] + gain[i - 1][j - 1]:
                i, j = i - 1, j - 1
                pairs.append((left[i], right[j]))
            elif best[i][j] == best[i - 1][j]:
                i -= 1
            else:
                j -= 1
        known[id(a), id(b)] = 1 + best[-1][-1], pairs[::-1]
    return known[id(a), id(b)]


def merge(wrapper: Tree, tree: Tree, known: dict | None = None) -> None:
    """Add the nodes of ``tree`` that match none of ``wrapper`` to it, in their order."""
    known = {} if known is None else known
    pair_of = {id(y): x for x, y in matched(wrapper, tree, known)[1]}
    merged: list[Tree] = []
    left = list(wrapper[1].values())
    for child in tree[1].values():
        if twin := pair_of.get(id(child)):
            while left:
                merged.append(left.pop(0))
                if merged[-1] is twin:
                    break
            merge(twin, child, known)
        else:
            merged.append(child)
    wrapper[1] = dict(enumerate(merged + left))


def places(wrapper: Tree, tree: Tree) -> list[int | None]:
    """For each node of ``tree`` the number of its match in ``wrapper``, or None."""
    number = {id(n): i for i, n in enumerate(nodes(wrapper))}
    at: dict[int, int] = {id(tree): 0}
    known: dict = {}
    open_pairs = [(wrapper, tree)]
    while open_pairs:
        pairs = matched(*open_pairs.pop(), known)[1]
        at.update((id(y), number[id(x)]) for x, y in pairs)
        open_pairs += pairs
    return [at.get(id(n)) for n in nodes(tree)]
