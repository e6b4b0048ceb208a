"""Generate training labels for the block labeller without manual annotation.

Pages with a single ``<article>`` are labelled from their markup. They do not represent pages with poorer markup,
so their words also fill synthetic layouts with known labels and varying amounts of semantic tags and class names.
"""

from collections.abc import Sequence
from html import escape
from random import Random

from tablescout.llm.html_blocks import Block, Element

# Maps each page section to its semantic tag and its typical class names.
PAGE_SECTIONS = {
    "article": (
        "article",
        "article article-body content entry entry-content main-text post post-body story text",
    ),
    "menu": ("nav", "breadcrumb breadcrumbs menu nav navbar navigation pagination"),
    "header": ("header", "header masthead site-header topbar"),
    "footer": (
        "footer",
        "bottom colophon contentinfo copyright foot footer legal site-footer",
    ),
    "sidebar": (
        "aside",
        "complementary popular rail recommended related side sidebar teaser trending widget",
    ),
    "notice": (
        "dialog",
        "alert consent cookie cookie-banner cookies gdpr modal notice popup",
    ),
    "advert": ("aside", "ad ads advert advertisement banner promo sponsor sponsored"),
    "sharing": ("nav", "share sharing social tags"),
    "form": ("form", "login newsletter search signup subscribe"),
    "comments": (
        "section",
        "comment comment-list comments discussion replies reply responses",
    ),
}
WRAPPER_CLASSES = (
    "col container content grid inner layout main page row wrap wrapper".split()
)

# Tags and names of elements whose content is never main text.
BOILERPLATE_SELECTORS = {"aside", "button", "dialog", "footer", "form", "nav"} | {
    f".{name}"
    for section, (_, names) in PAGE_SECTIONS.items()
    if section not in ("article", "header")
    for name in names.split()
}


def labels_from_markup(blocks: Sequence[Block]) -> list[float] | None:
    """Label article blocks 1, other ``<h1>`` blocks NaN and the rest 0. Return None unless exactly one article has text."""

    def find_enclosing_article(element: Element | None) -> Element | None:
        outermost = None
        while element:
            if not BOILERPLATE_SELECTORS.isdisjoint((element.tag, *element.names)):
                return None
            outermost = element if element.tag == "article" else outermost
            element = element.parent
        return outermost

    articles = [find_enclosing_article(block.element) for block in blocks]
    if len(set(articles) - {None}) != 1:
        return None
    unlabelled = float("nan")
    return [
        1 if article else unlabelled if block.element.tag == "h1" else 0
        for block, article in zip(blocks, articles)
    ]


class SyntheticPage:
    """A random page built from slices of ``words``, with its ``html`` and its block ``labels`` in document order."""

    def __init__(self, words: Sequence[str], rng: Random):
        self.words = words
        self.random = rng
        self.labels = []
        self.semantic, self.named = rng.choice(
            [(0.9, 0.3), (0.5, 0.6), (0, 1), (0, 0.6), (0, 0), (0, 0)]
        )
        use_table_layout = not self.semantic and self._chance(0.3)
        self.unboxed = 0.7 if use_table_layout else 0.1
        self.paragraph_tag = rng.choice(["p"] * 5 + ["div", "div", ""])
        self.paragraph_boxes = rng.choices(
            ["div", "section"], k=rng.choice([0] * 6 + [1, 2])
        )
        top = self._some(header=0.6, menu=0.9, notice=0.4, advert=0.4, form=0.2)
        left = self._some(sidebar=0.25, menu=0.2)
        middle = self._part("article") + self._some(
            sharing=0.2, advert=0.2, comments=0.5, form=0.2
        )
        right = self._some(sidebar=0.5, advert=0.3)
        bottom = self._some(footer=0.9, notice=0.2, menu=0.2)
        if use_table_layout and self._chance(0.5):
            body = f"<table>{self._row(top)}{self._row(left, middle, right)}{self._row(bottom)}</table>"
        elif use_table_layout:
            body = f"{top}<table>{self._row(left, middle, right)}</table>{bottom}"
        else:
            body = top + self._wrap(left + self._wrap(middle) + right) + bottom
        self.html = (
            f"<html><body>{self._wrap(body)}</body></html>"
            if self._chance(0.9)
            else body
        )

    def _chance(self, probability: float) -> bool:
        return self.random.random() < probability

    def _times(self, min_count: int, max_count: int) -> range:
        return range(self.random.randint(min_count, max_count))

    def _some(self, **probabilities: float) -> str:
        sections = [
            section
            for section, probability in probabilities.items()
            if self._chance(probability)
        ]
        return "".join(map(self._part, self.random.sample(sections, len(sections))))

    def _wrap(self, inner_html: str) -> str:
        if self._chance(0.5):
            return inner_html
        tag = "main" if self._chance(self.semantic / 3) else "div"
        return f'<{tag} class="{self.random.choice(WRAPPER_CLASSES) if self._chance(self.named) else ""}">{inner_html}</{tag}>'

    def _row(self, *cells: str) -> str:
        return f"<tr>{''.join(f'<td>{cell}</td>' for cell in cells)}</tr>"

    def _part(self, section: str) -> str:
        """Render a page section in its own element or, occasionally, delimited only by ``<hr>`` tags."""
        tag, class_names = PAGE_SECTIONS[section]
        inner_html = getattr(self, f"_{section}")()
        class_name = (
            self.random.choice(class_names.split()) if self._chance(self.named) else ""
        )
        if section != "form" and not self._chance(self.semantic):
            if not class_name and self._chance(
                max(self.unboxed, 0.4 * (section in ("article", "menu")))
            ):
                return f"<hr>{inner_html}<hr>"
            tag = self.random.choice(["div"] * 7 + ["section"])
        elif section == "article" and self._chance(0.25):
            tag = "main"
        return f'<{tag} class="{class_name}">{inner_html}</{tag}>'

    def _block(
        self, tag: str, median_words: int, label: int = 0, linked: float = 0
    ) -> str:
        """Render a block that is entirely a link with probability ``linked``, and otherwise may contain a short link."""
        self.labels.append(label)
        start = self.random.randrange(len(self.words))
        length = self.random.lognormvariate(0, 0.9) * median_words
        words = [
            escape(word) for word in self.words[start : start + max(1, round(length))]
        ]
        if self._chance(linked):
            words = ["<a href=#>", *words, "</a>"]
        elif len(words) > 6 and self._chance(0.2):
            words[2:5] = ["<a href=#>", *words[2:5], "</a>"]
        text = " ".join(words) + ("." if median_words > 8 and self._chance(0.8) else "")
        return f"<{tag}>{text}</{tag}>" if tag else text

    def _prose(self, tag: str, linked: float = 0) -> str:
        """Render a boilerplate block that may be as long as an article paragraph."""
        return self._block(tag, self.random.choice([10, 20, 45]), linked=linked)

    def _links(self, median_words: int) -> str:
        if self._chance(0.3):
            return self._block("div", 4 * median_words, linked=1)
        return f"<ul>{''.join(self._block('li', median_words, linked=0.95) for _ in self._times(2, 6))}</ul>"

    def _article(self) -> str:
        title = (
            self._block(self.random.choice(["h1"] * 3 + ["h2"]), 7, 1)
            if self._chance(0.85)
            else ""
        )
        title = (
            f"<header>{title}</header>" if self._chance(self.semantic / 3) else title
        )
        passage_indices = self._times(0, self.random.choice([3, 12]))
        body = self._paragraph(45) + "".join(self._passage() for _ in passage_indices)
        trailing_sections = (
            self._some(footer=0.5, comments=0.5)
            if self._chance(max(self.semantic, self.named) / 3)
            else ""
        )
        return (
            title
            + (self._wrap(body) if self._chance(0.5) else body)
            + trailing_sections
        )

    def _paragraph(self, median_words: int) -> str:
        paragraph = self._block(self.paragraph_tag, median_words, 1) + (
            "" if self.paragraph_tag else "<br><br>"
        )
        for tag in self.paragraph_boxes:
            paragraph = f"<{tag}>{paragraph}</{tag}>"
        return paragraph

    def _passage(self) -> str:
        match self.random.randrange(30):
            case 0 | 1 if self.semantic or self.named:
                return self._part(
                    self.random.choice(
                        ["advert", "advert", "sharing", "sidebar", "form"]
                    )
                )
            case 2 | 3:
                return self._block(
                    self.random.choice(["h2", "h3"]), 5, 1
                ) + self._paragraph(45)
            case 4:
                tag = self.random.choice(["ul", "ol"])
                return f"<{tag}>{''.join(self._block('li', 9, 1) for _ in self._times(2, 4))}</{tag}>"
            case 5:
                return f"<blockquote>{self._block(self.random.choice(['', 'p']), 25, 1)}</blockquote>"
            case 6:
                return self._block("pre", 20, 1)
            case 7:
                return f"<figure>{self._block('figcaption', 9, 1)}</figure>"
            case 8:
                cells = (
                    self._block(self.random.choice(["td", "td", "th"]), 3, 1)
                    for _ in self._times(2, 4)
                )
                return f"<table><tr>{''.join(cells)}</tr></table>"
            case 9:
                return (
                    f"<section>{self._block('h2', 5, 1)}{self._paragraph(45)}</section>"
                )
        return self._paragraph(self.random.choice([45, 45, 45, 9]))

    def _menu(self) -> str:
        return self._links(1)

    def _sharing(self) -> str:
        return self._links(1)

    def _header(self) -> str:
        return self._block(
            self.random.choice(["h1", "div", "p"]), 3, linked=0.5
        ) + self._some(menu=0.5, notice=0.2)

    def _footer(self) -> str:
        tag = self.random.choice(["", "", "p", "p", "div", "address", "center"])
        return self._some(menu=0.4) + self._prose(tag)

    def _sidebar(self) -> str:
        heading = (
            self._block(self.random.choice(["h2", "h3", "h4"]), 2)
            if self._chance(0.7)
            else ""
        )
        renderers = [
            lambda: self._links(5),
            lambda: self._prose("p", 0.2),
            lambda: self._prose("p", 0.2),
        ]
        return heading + "".join(
            render()
            for render in self.random.sample(renderers, self.random.randint(1, 3))
        )

    def _notice(self) -> str:
        text = self._prose(self.random.choice(["", "p"]))
        return text + "".join(self._block("button", 1) for _ in self._times(0, 2))

    def _advert(self) -> str:
        return self._prose(self.random.choice(["", "", "p"]), linked=0.3)

    def _form(self) -> str:
        return (
            self._block(self.random.choice(["label", "p"]), 9)
            + "<input>"
            + self._block("button", 1)
        )

    def _comments(self) -> str:
        heading = (
            self._block(self.random.choice(["h2", "h3"]), 2)
            if self._chance(0.7)
            else ""
        )
        tag = (
            "article"
            if self._chance(self.semantic / 3)
            else self.random.choice(["div", "div", "li"])
        )
        class_name = "comment" if self._chance(self.named) else ""
        has_author = self._chance(0.7)

        def render_comment() -> str:
            author = self._block("div", 3, linked=0.4) if has_author else ""
            return f'<{tag} class="{class_name}">{author}{self._block("p", 30)}</{tag}>'

        return heading + "".join(render_comment() for _ in self._times(1, 5))
