"""Main text of web pages: a recurrent network labels every text block of a page.

A page becomes the sequence of its text blocks.  A block is described by the elements
around it (names, classes and ids), its words, and a few measures such as its length and
its share of link text.  A bidirectional LSTM reads the whole sequence in both directions,
so each block is judged by what comes before and after it, and the blocks labelled as
article make up the text.

The network is small and is trained where the job starts, in well under a minute, on
pages that ``sample_layouts`` composes from common page parts.  No trained weights and no
labelled pages are needed.
"""

from __future__ import annotations

import html
import math
import random
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.sources.tables import read_table

# ---------------------------------------------------------------- blocks

#: Comments; elements whose content isn't page text; tags, with quoted ">" inside them.
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|title|textarea|select|svg|iframe|object)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][a-zA-Z0-9]*)((?:[^'\">]++|\"[^\"]*\"|'[^']*')*+)>"
    r"|<[/!?a-zA-Z][^>]*(?:>|\Z)",
    re.S | re.I,
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
SELF_CLOSING = frozenset("p li dt dd tr td th option".split())

PATH_SIZE, WORD_SIZE, MEASURES = 160, 64, 8


class Block:
    """A run of text between block elements, with the elements around it."""

    __slots__ = ("linked", "path", "text")

    def __init__(self, text: str, path: tuple[str, ...], linked: int):
        self.text, self.path, self.linked = text, path, linked


def blocks(page: str) -> list[Block]:
    """The text blocks of a page in order; character references are decoded and white space is single."""
    out: list[Block] = []
    stack: list[tuple[str, tuple[str, ...]]] = []
    parts: list[str] = []
    at, linked, in_link = 0, 0, False

    def flush() -> None:
        nonlocal linked
        if parts:
            text = " ".join(html.unescape("".join(parts)).split())
            if text:
                out.append(Block(text, stack[-1][1] if stack else (), linked))
            parts.clear()
        linked = 0

    for tag in _MARKUP.finditer(page):
        if tag.start() > at:
            parts.append(page[at : tag.start()])
            if in_link:
                linked += tag.start() - at
        at = tag.end()
        name = tag[3]
        if name is None:
            continue
        name = name.lower()
        if name in INLINE:
            if name == "a":
                in_link = not tag[2]
            continue
        if name == "br":
            parts.append(" ")
            continue
        flush()
        if name in EMPTY:
            continue
        if tag[2]:
            for depth in range(len(stack) - 1, -1, -1):
                if stack[depth][0] == name:
                    del stack[depth:]
                    break
            continue
        if name in SELF_CLOSING and stack and stack[-1][0] == name:
            stack.pop()
        names = [name]
        for values in _NAMES.findall(tag[4]) if tag[4] else ():
            names += [f".{n.lower()}" for n in _NAME_PARTS.findall("".join(values))]
        stack.append((name, (stack[-1][1] if stack else ()) + tuple(names)))
    parts.append(page[at:])
    flush()
    return out


def _slot(word: str, size: int) -> int:
    return zlib.crc32(word.encode()) % size


@lru_cache(maxsize=50_000)
def _word_slot(word: str) -> int:
    return PATH_SIZE + _slot(word.strip(".,:;!?"), WORD_SIZE)


@lru_cache(maxsize=20_000)
def _path_slots(path: tuple[str, ...]) -> tuple[int, ...]:
    """Slots of all names around a block, and of the innermost ones once more under names of their own."""
    inner = tuple(f">{n}" for n in path[-2:])
    return tuple({_slot(n, PATH_SIZE) for n in path + inner if n not in ("html", "body")})


def features(page: list[Block]) -> np.ndarray:
    """A row for each block: element names, words and measures."""
    out = np.zeros((len(page), PATH_SIZE + WORD_SIZE + MEASURES), np.float32)
    rows, columns, values, measures = [], [], [], []
    for i, block in enumerate(page):
        text = block.text
        around = _path_slots(block.path)
        words = text.lower().split()
        columns += around
        columns += [_word_slot(w) for w in words]
        values += [1.0] * len(around) + [len(words) ** -0.5] * len(words)
        rows += [i] * (len(around) + len(words))
        measures.append(
            (
                min(math.log1p(len(text)) / 8, 1),
                min(block.linked / len(text), 1),
                text[-1] in ".!?",
                min(len(words) / 8, 1),
                i / len(page),
                1 / (1 + i),
                1 / (len(page) - i),
                1,
            )
        )
    out[rows, columns] = values
    if page:
        out[:, -MEASURES:] = measures
    return out


# ---------------------------------------------------------------- network


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class BlockLabeller:
    """A bidirectional LSTM over feature sequences with one output per block."""

    def __init__(self, inputs: int, hidden: int = 24, seed: int = 7):
        draw = np.random.default_rng(seed)
        self.hidden = hidden
        self.weights = {}
        for way in "fb":
            self.weights[f"x{way}"] = draw.normal(0, 0.1, (inputs, 4 * hidden)).astype(np.float32)
            self.weights[f"h{way}"] = draw.normal(0, 0.1, (hidden, 4 * hidden)).astype(np.float32)
            bias = np.zeros(4 * hidden, np.float32)
            bias[hidden : 2 * hidden] = 1  # remember at first
            self.weights[f"c{way}"] = bias
        self.weights["out"] = draw.normal(0, 0.1, 2 * hidden).astype(np.float32)
        self.weights["bias"] = np.zeros(1, np.float32)

    def _read(self, x: np.ndarray, mask: np.ndarray, way: str, tape: list | None = None) -> np.ndarray:
        """States after each step; padding leaves the state as it is.  ``x`` is (step, page, feature).

        ``tape`` takes what training needs of each step.
        """
        steps, pages, _ = x.shape
        n = self.hidden
        gates_in = x @ self.weights[f"x{way}"] + self.weights[f"c{way}"]
        state, cell = np.zeros((pages, n), np.float32), np.zeros((pages, n), np.float32)
        states = np.zeros((steps, pages, n), np.float32)
        for t in range(steps) if way == "f" else range(steps - 1, -1, -1):
            gates = gates_in[t] + state @ self.weights[f"h{way}"]
            opened = _sigmoid(gates[:, : 3 * n])
            take, keep, show = opened[:, :n], opened[:, n : 2 * n], opened[:, 2 * n :]
            new = np.tanh(gates[:, 3 * n :])
            live = mask[t][:, None]
            after = np.where(live, keep * cell + take * new, cell)
            shown = np.tanh(after)
            if tape is not None:
                tape.append((t, state, cell, take, keep, show, new, shown, live))
            state, cell = np.where(live, show * shown, state), after
            states[t] = state
        return states

    def margins(self, x: np.ndarray, mask: np.ndarray, tape_f: list | None = None, tape_b: list | None = None) -> tuple[np.ndarray, np.ndarray]:
        both = np.concatenate([self._read(x, mask, "f", tape_f), self._read(x, mask, "b", tape_b)], axis=2)
        return both @ self.weights["out"] + self.weights["bias"], both

    def gradients(self, x: np.ndarray, mask: np.ndarray, labels: np.ndarray) -> tuple[dict[str, np.ndarray], float]:
        """Gradients of the mean log loss over all blocks, by backpropagation through time."""
        tape_f, tape_b = [], []
        margin, both = self.margins(x, mask, tape_f, tape_b)
        chance, n, total = _sigmoid(margin), self.hidden, mask.sum()
        error = (chance - labels) * mask / total
        out = {"out": np.tensordot(error, both, ((0, 1), (0, 1))), "bias": error.sum(keepdims=True)[0]}
        for way, tape, part in (("f", tape_f, slice(0, n)), ("b", tape_b, slice(n, 2 * n))):
            from_out = error[:, :, None] * self.weights["out"][part]
            recurrent = self.weights[f"h{way}"]
            d_state, d_cell = np.zeros(both.shape[1:2] + (n,), np.float32), np.zeros(both.shape[1:2] + (n,), np.float32)
            d_gates = np.zeros(x.shape[:2] + (4 * n,), np.float32)
            d_recurrent = np.zeros_like(recurrent)
            for t, before, cell, take, keep, show, new, shown, live in reversed(tape):
                d_state = d_state + from_out[t]
                inner = d_cell + d_state * show * (1 - shown**2)
                gate = np.concatenate(
                    [inner * new * take * (1 - take), inner * cell * keep * (1 - keep), d_state * shown * show * (1 - show), inner * take * (1 - new**2)], axis=1
                )
                gate = np.where(live, gate, 0)
                d_gates[t] = gate
                d_recurrent += before.T @ gate
                d_state = np.where(live, gate @ recurrent.T, d_state)
                d_cell = np.where(live, inner * keep, d_cell)
            flat = d_gates.reshape(-1, 4 * n)
            out |= {f"x{way}": x.reshape(len(flat), -1).T @ flat, f"h{way}": d_recurrent, f"c{way}": flat.sum(axis=0)}
        loss = -np.log(np.where(labels > 0, chance, 1 - chance) + 1e-9)[mask].mean()
        return out, float(loss)

    def label(self, pages: list[np.ndarray]) -> list[np.ndarray]:
        """Which blocks are article text, for each page's features; pages of similar length are read together."""
        out: list[np.ndarray] = [np.zeros(0, bool)] * len(pages)
        order = sorted((i for i in range(len(pages)) if len(pages[i])), key=lambda i: len(pages[i]))
        at = 0
        while at < len(order):
            end = at + 1
            while end < len(order) and end - at < 256 and len(pages[order[end]]) * (end + 1 - at) <= 8_000:
                end += 1
            group = [pages[i] for i in order[at:end]]
            x, mask = _padded(group)
            margin, _ = self.margins(x, mask)
            for column, i in enumerate(order[at:end]):
                out[i] = margin[: len(pages[i]), column] > 0
            at = end
        return out


def _padded(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    steps = max(map(len, pages))
    x = np.zeros((steps, len(pages), pages[0].shape[1]), np.float32)
    mask = np.zeros((steps, len(pages)), bool)
    for i, page in enumerate(pages):
        x[: len(page), i], mask[: len(page), i] = page, True
    return x, mask


def train(layouts: list[tuple[str, list[str]]], epochs: int = 8, batch: int = 32, rate: float = 0.01) -> BlockLabeller:
    """Fit a labeller on pages with the texts of their article blocks (Adam steps on shuffled batches)."""
    pages = []
    for page, article in layouts:
        found, wanted = blocks(page), set(article)
        if found:
            pages.append((features(found), np.array([b.text in wanted for b in found], np.float32)))
    model = BlockLabeller(pages[0][0].shape[1])
    first = {k: np.zeros_like(w) for k, w in model.weights.items()}
    second = {k: np.zeros_like(w) for k, w in model.weights.items()}
    draw, step = np.random.default_rng(11), 0
    for epoch in range(epochs):
        order = draw.permutation(len(pages))
        for at in range(0, len(order), batch):
            group = [pages[i] for i in order[at : at + batch]]
            x, mask = _padded([g[0] for g in group])
            labels = np.zeros(mask.shape, np.float32)
            for i, (_, own) in enumerate(group):
                labels[: len(own), i] = own
            gradients, _ = model.gradients(x, mask, labels)
            step += 1
            pace = rate * (1 - epoch / epochs)
            for k, g in gradients.items():
                first[k] += 0.1 * (g - first[k])
                second[k] += 0.001 * (g * g - second[k])
                model.weights[k] -= pace * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.999**step)) + 1e-8)
    return model


# ---------------------------------------------------------------- training pages

#: Page parts that aren't article text: elements, class names, and phrases that occur in them.
PARTS = {
    "menu": ("nav ul div", "nav navbar menu main-menu topnav navigation breadcrumbs tabs links", "Home|About us|Contact|News|Products|Blog|Archive"),
    "header": ("header div", "header masthead site-header top-bar logo tagline branding", "Welcome|Search|Menu|Skip to content|Log in"),
    "sidebar": ("aside div", "sidebar side widget related popular trending recommended latest tags author-box", "Related articles|Most read|Popular posts|Tags|Archives|You may also like"),
    "footer": ("footer div", "footer site-footer copyright bottom legal colophon", "© 2024 All rights reserved.|Privacy policy|Terms of use|Imprint|Powered by"),
    "notice": ("div section", "cookie cookie-banner consent notice gdpr alert popup modal newsletter overlay", "We use cookies to improve your visit.|Accept all|Subscribe to our newsletter.|Please enable JavaScript."),
    "advert": ("div aside section", "ad ads advert advertisement sponsored promo sponsor banner adsbox commercial", "Advertisement|Sponsored|Buy now|Limited offer!"),
    "form": ("form", "search login subscribe contact signup comment-form", "Your name|Your e-mail|Send|Submit|Leave a reply"),
    "comments": ("section div ol", "comments comment-list replies responses discussion disqus feedback", "3 comments|Reply|Anonymous says:|Report"),
    "share": ("div ul", "share social sharing buttons follow meta byline", "Share on social media|Tweet|Print|Follow us|5 min read"),
}
ARTICLE_CLASSES = "content article post entry main story text body post-content article-body entry-content page-content single"
WRAPPERS = "container wrapper row col page site inner layout grid outer"


def _sentences(draw: random.Random, words: int) -> str:
    """Invented text: any language's words may stand in an article, so none are used."""
    out, start = [], True
    for _ in range(words):
        word = "".join(draw.choice("aeiouéö") + draw.choice("bcdfghklmnprstvw") for _ in range(draw.randint(1, 4)))[draw.randint(0, 1) :]
        stop = draw.random() < 0.12
        out.append((word.capitalize() if start else word) + ("." if stop else ""))
        start = stop
    text = " ".join(out)
    style = draw.random()
    text = text.upper() if style < 0.05 else " ".join(out[:3] * (words // 3 + 1)) if style < 0.1 else text
    return text if draw.random() < 0.15 else text.rstrip(".") + "."


def _element(draw: random.Random, name: str, classes: str, inner: str, named: float) -> str:
    kind = f' {draw.choice(("class", "class", "id"))}="{draw.choice(classes.split())}"' if classes and draw.random() < named else ""
    return f"<{name}{kind}>{inner}</{name}>"


def _part(draw: random.Random, kind: str) -> str:
    names, classes, phrases = PARTS[kind]
    name = draw.choice(names.split())
    items = []
    for _ in range(draw.randint(1, 8 if kind in ("menu", "sidebar", "comments") else 3)):
        words = draw.choice((1, 2, 3, 6, 12, 30)) if kind != "comments" else draw.choice((3, 10, 40, 80))
        text = draw.choice(phrases.split("|")) if draw.random() < 0.35 else _sentences(draw, min(words, 3) if kind == "menu" else words)
        if kind in ("menu", "sidebar", "share", "footer") and draw.random() < 0.8 or draw.random() < 0.1:
            text = f'<a href="/x">{text}</a>'
        items.append(text)
    wrap = draw.choice(("li", "p", "div", "span")) if kind != "menu" else "li"
    plain = len(items) == 1 or draw.random() < 0.2
    inner = " &middot; ".join(items) if plain else "".join(f"<{wrap}>{i}</{wrap}>" for i in items)
    if wrap == "li" and name not in ("ul", "ol") and not plain:
        inner = f"<ul>{inner}</ul>"
    # An element that says what it is needs no class.
    return _element(draw, name, classes, inner, 0.5 if name in ("nav", "header", "footer", "aside", "form") else 1)


def sample_layouts(n: int, seed: int = 1) -> list[tuple[str, list[str]]]:
    """Composed pages, each with the texts of its article blocks."""
    draw, out = random.Random(seed), []
    for _ in range(n):
        article: list[str] = []

        def own(name: str, words: int) -> str:
            text = _sentences(draw, words)
            article.append(text)
            inner = text if draw.random() < 0.7 else f"<b>{text}</b>" if draw.random() < 0.5 else f"<b>{text}<br>"
            return f"<{name}>{inner}" + (f"</{name}>" if draw.random() < 0.9 or name != "p" else "")

        body = [own("h1", draw.randint(1, 12))] if draw.random() < 0.85 else []
        for _ in range(draw.choice((1, 1, 2, 3, 5, 8, 14, 25))):
            kind = draw.random()
            words = int(2 ** draw.uniform(0, 8))
            if kind < 0.75:
                body.append(own("p", words))
            elif kind < 0.82:
                body.append(own(draw.choice(("h2", "h3")), draw.randint(1, 8)))
            elif kind < 0.88:
                body.append("<ul>" + "".join(own("li", draw.randint(1, 25)) for _ in range(draw.randint(2, 6))) + "</ul>")
            elif kind < 0.92:
                body.append("<table><tr>" + "".join(own("td", draw.randint(1, 5)) for _ in range(draw.randint(2, 6))) + "</tr></table>")
            elif kind < 0.95:
                body.append("<blockquote>" + own("p", draw.randint(5, 40)) + "</blockquote>")
            else:
                body.append(_part(draw, draw.choice(("advert", "share", "sidebar", "notice"))))
        name = draw.choice(("article", "article", "main", "div", "section"))
        main = _element(draw, name, ARTICLE_CLASSES, "".join(body), 0.4 if name in ("article", "main") else 0.9)
        before = [_part(draw, k) for k in ("notice", "header", "menu", "advert", "form", "share") if draw.random() < 0.5]
        after = [_part(draw, k) for k in ("share", "advert", "comments", "form", "sidebar", "notice", "footer") if draw.random() < 0.5]
        if draw.random() < 0.2:
            before.append(_part(draw, "sidebar"))
        if draw.random() < 0.03:  # a bare text
            before, after, main = [], [], "".join(body)
        page = "".join(before) + main + "".join(after)
        for _ in range(draw.randint(0, 2)):
            page = _element(draw, "div", WRAPPERS, page, 0.8)
        out.append((f"<html><head><title>x</title></head><body>{page}</body></html>", article))
    return out


@lru_cache(maxsize=1)
def default_labeller(layouts: int = 2_500) -> BlockLabeller:
    """The labeller trained on composed layouts; once for each process."""
    return train(sample_layouts(layouts))


# ---------------------------------------------------------------- Spark


def _text_batches(batches: Iterator[pa.RecordBatch], model: BlockLabeller, rows: int = 200) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, len(batch), rows):
            part = batch.slice(at, rows)
            pages = [blocks(p) if p else [] for p in part.column(0).to_pylist()]
            labels = model.label([features(p) for p in pages])
            texts = [" ".join(b.text for b, good in zip(p, own, strict=True) if good) for p, own in zip(pages, labels, strict=True)]
            yield pa.RecordBatch.from_arrays([*part.columns[1:], pa.array(texts, pa.string())], [*part.schema.names[1:], "text"])


def main_texts(pages: DataFrame, html_column: str = "html", keep: tuple[str, ...] = ("page_id", "url"), model: BlockLabeller | None = None) -> DataFrame:
    """The columns ``keep`` of each row with ``text``, the page's article text.

    Blocks are joined by one space in page order.  Null and empty pages, and pages without
    an article, have an empty text.  Other columns are not read.
    """
    model = model or default_labeller()
    kept = ", ".join(f"`{c}` {pages.schema[c].dataType.simpleString()}" for c in keep)
    return pages.select(html_column, *keep).mapInArrow(lambda batches: _text_batches(batches, model), f"{kept}, text string")


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Article text of all pages: page_id, url, text, n_chars."""
    texts = main_texts(read_table(spark, source_dir, "pages"))
    return texts.select("page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars"))
