"""Synthetic pages with known main text, for training an extractor without hand-labelled data.

Pages vary common layouts across three markup styles: semantic elements, named ``div`` elements, and
anonymous ones distinguishable only by text, links and position. Names are noisy, as on real pages:
wrappers carry page state classes, sections are named after their topic, inline elements have
arbitrary names, and some boilerplate has meaningless names.
"""

from collections.abc import Callable
from random import Random
from string import ascii_lowercase

SEMANTIC, NAMED, ANONYMOUS = range(3)

# Each page part's semantic tag, if any, and the class or id keywords that sites use for it.
PARTS = {
    "article": ("article", "article post entry story content hentry blog"),
    "text": ("section", "content body text prose inner main"),
    "title": ("header", "header head headline title intro"),
    "columns": ("main", "main content container wrapper page primary layout"),
    "masthead": ("header", "header masthead topbar banner branding logo"),
    "menu": (
        "nav",
        "nav navbar navigation menu breadcrumb breadcrumbs pagination pager toolbar",
    ),
    "share": (None, "share sharing social follow tags"),
    "sidebar": (
        "aside",
        "sidebar side aside widget related recommended popular trending rail",
    ),
    "advert": (
        None,
        "ad ad ads advert adverts advertisement advertising adsbygoogle sponsor"
        " sponsored promo promoted promotion",
    ),
    "notice": (
        None,
        "cookie cookies consent gdpr notice alert popup modal overlay disclaimer",
    ),
    "form": ("form", "newsletter subscribe subscription signup login search"),
    "footer": ("footer", "footer foot copyright colophon legal"),
    "comments": (
        None,
        "comments comments comment discussion replies reply respond responses",
    ),
}
BOILERPLATE_PARTS = (
    "masthead menu share sidebar advert notice form footer comments".split()
)
# Prefixes and suffixes for those keywords, and class names used only for layout or styling.
POSITION_WORDS = (
    "site top main page post entry article global left right inline bottom user".split()
)
CONTAINER_WORDS = "box bar area wrap wrapper container block slot list section links content body".split()
NEUTRAL_CLASSES = "row col column grid flex wrap inner container block section card item clearfix".split()
# Templates for wrapper classes that refer to a page feature or topic.
STATE_CLASS_TEMPLATES = (
    "has-{} with-{} no-{} show-{} category-{} tag-{} {}-enabled {}-active {}-closed {}-open {}-on"
).split()
HEADINGS = {
    "comments": (
        "{} comments",
        "Comments ({})",
        "Comments",
        "1 comment",
        "{} responses",
        "{} replies",
        "Reader comments",
        "Leave a reply",
        "Leave a comment",
        "Join the discussion",
        "{} Kommentare",
        "{} commentaires",
        "{} comentarios",
    ),
    "share": ("Share", "Share this", "Follow us", "Tags"),
    "sidebar": (
        "Related posts",
        "Related articles",
        "Related",
        "You may also like",
        "Read more",
        "Most popular",
        "Recent posts",
        "More from us",
        "About the author",
        "Categories",
    ),
}


def made_up_page(seed: int) -> tuple[str, str]:
    """Generate a synthetic page and return its HTML and main text."""
    generator = _PageGenerator(seed)
    return generator.page(), "\n\n".join(generator.main_blocks)


class _PageGenerator:
    def __init__(self, seed: int) -> None:
        self.dice = Random(seed)
        self.style = self.pick(SEMANTIC, SEMANTIC, NAMED, NAMED, ANONYMOUS)
        self.marked = self.style != ANONYMOUS
        self.busy = self.pick(0.0, 0.3, 0.6, 0.6, 0.9)
        self.wordy = (
            self.pick(15, 60, 150, 250, 250, 1200)
            if self.marked
            else self.pick(250, 600)
        )
        self.main_blocks: list[str] = []

    def page(self) -> str:
        if self.chance(0.01):
            return self.main(self.wordy)
        has_article = self.chance(0.94)
        # Boilerplate needs no descriptive name when the article itself is explicitly marked up.
        unmarked_prob = self.pick(0, 0, 0.3, 0.8) * has_article
        after_article = self.some(
            unmarked_prob, self.share, self.teasers, self.form, self.advert
        )
        if has_article and self.chance(0.5):
            after_article += self.comments(self.chance(0.5))
        column_parts = [
            self.nested(
                self.article() + after_article if has_article else after_article
            )
        ]
        column_parts.insert(self.pick(0, 1, 1), self.some(unmarked_prob, self.sidebar))
        columns = self.some(unmarked_prob, self.advert) + "".join(column_parts)
        if self.chance(0.4):
            columns = self.region(columns, "columns")
        body = self.some(
            unmarked_prob, self.notice, self.masthead, self.menu
        ) + self.nested(columns)
        body += self.some(
            unmarked_prob, self.pick(self.form, self.menu), self.footer, self.notice
        )
        if has_article and self.chance(0.05):
            body = f"<form{self.attributes(self.word())}>{body}</form>"
        opening_tags = f"<html><body{self.attributes(*self.states())}>"
        return (
            f"{opening_tags}{self.nested(body)}</body></html>"
            if self.chance(0.85)
            else body
        )

    def article(self) -> str:
        tag, title = self.pick(*["h1"] * 6, "h2"), ""
        if self.chance(0.85):
            title = self.element(tag, self.main(60))
            for lead_or_byline_chars in (150, 30):
                if self.chance(0.25):
                    title += self.element(
                        self.pick("p", "p", "h2"), self.main(lead_or_byline_chars)
                    )
        is_title_separate = self.chance(0.15)
        if title and self.chance(0.4):
            title = self.region(
                title, "title", unmarked=is_title_separate and self.style == SEMANTIC
            )
        text = self.passages(self.pick(0, 1, 1, 2, 2, 3, 5, 8, 15) + (not self.marked))
        tag, name = self.pick("section", "section", "div"), self.maybe(
            self.plain_name()
        )
        text += "".join(
            self.section(tag, name) for _ in range(self.pick(0, 0, 0, 1, 1, 2, 4))
        )
        text += self.passages(self.pick(0, 0, 0, 1))
        if self.chance(0.4):
            text = self.region(self.nested(text), "text")
        if self.marked and self.chance(0.4):
            text += self.some(0, self.share, self.footer)
            text += self.maybe(self.comments(self.chance(0.3), must_tell=True))
        if self.marked and not title and self.chance(0.5):
            topic = self.topic()
            heading = f"<h1>{' '.join(topic)}</h1>"
            self.main_blocks.insert(0, " ".join(topic))
            text = f'<section id="{"-".join(topic)}">{heading}{text}</section>'
        if is_title_separate:
            return title + (text if self.chance(0.5) else self.region(text, "article"))
        return self.region(
            title + text, self.pick("article", "article", "article", "columns")
        )

    def section(self, tag: str, name: str) -> str:
        topic = self.topic()
        name = f' class="{name}"' * bool(
            name
        ) + f' id="{"-".join(topic)}"' * self.chance(0.5)
        return f"<{tag}{name}>{self.heading(topic)}{self.passages(self.pick(1, 1, 2, 4))}</{tag}>"

    def heading(self, topic: list[str]) -> str:
        self.main_blocks.append(self.pick("", "", "", "2 ") + " ".join(topic))
        id_attr = self.pick("", f' id="{"-".join(topic)}"')
        return self.pick(
            "<h2{}>{}</h2>", "<h3{}>{}</h3>", "<h2><span{}>{}</span></h2>"
        ).format(id_attr, self.main_blocks[-1])

    def passages(self, count: int) -> str:
        parts = [self.paragraph() if n == 0 else self.passage() for n in range(count)]
        for render_boilerplate in (
            self.advert,
            self.advert,
            self.sidebar,
            self.form,
            self.share,
            self.notice,
        ):
            if self.marked and self.chance(self.busy / 4):
                parts.insert(
                    self.dice.randint(0, len(parts)), render_boilerplate(False)
                )
        return "".join(parts)

    def passage(self) -> str:
        match self.pick(
            *["p"] * 9, "h2", "h2", "li", "td", "code", "pair", *["other"] * 3
        ):
            case "p":
                return self.nested(self.paragraph(), 0.1)
            case "h2":
                return self.heading(self.topic())
            case "li":
                template = self.pick(
                    "<li>{}</li>", "<li>{}</li>", "<li><p>{}</li>", "<li><a>{}</a>"
                )
                template = template if self.marked else "<li>{}</li>"
                items = self.several(lambda: template.format(self.main(60)))
                return self.nested(self.element("ul", items), 0.15)
            case "pair":
                outer_tag, template = self.pick(
                    ("dl", "<dt>{}<dd>{}"),
                    ("details", "<summary>{}</summary><p>{}</p>"),
                    ("div", "<p>{}</p><p>{}</p>"),
                    ("blockquote", "<p>{}</p><cite>{}</cite>"),
                )
                return self.element(
                    outer_tag,
                    template.format(self.main(40), self.main(self.wordy)),
                    0.4,
                )
            case "td":
                rows = self.several(
                    lambda: f"<tr><td>{self.main(20)}<td>{self.main(40)}</tr>"
                )
                return f"<table{self.maybe(self.attributes(self.any_name()))}>{rows}</table>"
            case "code":
                return self.nested(
                    self.element("pre", self.spans(20, 0.7, self.any_name))
                )
        template, max_chars = self.pick(
            ("<blockquote><p>{}</p></blockquote>", self.wordy),
            ("<div>{}</div>", self.wordy),
            ("<hr>{}<hr>", self.wordy),
            ("<p><a>{}</a></p>", 40),
            ("<figure><img><figcaption>{}</figcaption></figure>", 60),
        )
        return template.format(self.main(max_chars))

    def paragraph(self) -> str:
        if self.chance(0.75):
            text = self.main(self.wordy)
        else:
            text = self.spans(self.wordy // 3, 0.5, lambda: "-".join(self.topic()))
        if self.marked and self.chance(0.06):
            advert = (
                f"<span{self.attributes(self.name('advert'))}>{self.words(40)}</span>"
            )
            return self.pick(f"<p>{text}{advert}</p>", f"<p>{text}</p>{advert}<hr>")
        return self.element("p", text)

    def spans(
        self, max_chars: int, wrap_prob: float, generate_name: Callable[[], str]
    ) -> str:
        """Generate one block of main text with some parts wrapped in inline elements."""
        parts = [self.words(max_chars) for _ in range(self.dice.randint(2, 5))]
        self.main_blocks.append(" ".join(parts))
        tags = (
            self.pick("span", "span", "a") if self.chance(wrap_prob) else None
            for _ in parts
        )
        return " ".join(
            f"<{tag}{self.attributes(generate_name())}>{part}</{tag}>" if tag else part
            for tag, part in zip(tags, parts)
        )

    def masthead(self, unmarked: bool) -> str:
        templates = [
            "<a>{}</a>",
            "<h1><a>{}</a></h1>",
            "<div>{}</div>",
            "<p>{}</p>",
            "<h1>{}</h1>",
        ]
        site_name = self.pick(
            *templates[: 5 if self.marked and not unmarked else 1]
        ).format(self.words(40))
        return self.region(site_name + self.some(0.3, self.menu), "masthead", unmarked)

    def menu(self, unmarked: bool) -> str:
        is_plain_text = self.marked and not unmarked and self.chance(0.15)
        return self.region(
            self.words(60) if is_plain_text else self.links(), "menu", unmarked
        )

    def share(self, unmarked: bool) -> str:
        label = self.pick("", self.words(15), self.caption("share"))
        return self.region(label + self.links(), "share", unmarked)

    def sidebar(self, unmarked: bool) -> str:
        content = self.pick(
            self.blurb(unmarked) + self.maybe(self.links()), self.links(60)
        )
        return self.region(
            self.maybe(self.caption("sidebar")) + content, "sidebar", unmarked
        )

    def teasers(self, unmarked: bool) -> str:
        tag = "article" if self.style == SEMANTIC and self.main_blocks else "div"
        render_teaser = f"<{tag}><h3><a>{{}}</a></h3><p>{{}}</p></{tag}>".format
        content = self.several(
            lambda: render_teaser(self.words(60), self.words(min(90, self.wordy)))
        )
        return self.region(
            self.maybe(self.caption("sidebar")) + content, "sidebar", unmarked
        )

    def comments(self, unmarked: bool, must_tell: bool = False) -> str:
        unmarked |= not self.marked
        tag = self.pick(
            "div", "div", "li", "article" if self.style == SEMANTIC else "div"
        )
        attrs = self.attributes(
            self.plain_name() if unmarked else self.name("comments")
        )
        author = self.pick(
            "", "<b>{0}</b>", "<div><a>{0}</a></div>", "<footer>{0}</footer>"
        )
        record_template = f"<{tag}{self.maybe(attrs)}>{author}<p>{{1}}</p></{tag}>"
        template = record_template if self.chance(0.75) else "<p>{1}</p>"
        max_chars = self.wordy if unmarked else self.pick(60, 200, 700)
        posts = self.several(
            lambda: template.format(self.words(15), self.words(max_chars))
        )
        has_heading = unmarked and (must_tell or not self.marked) or self.chance(0.5)
        heading = self.caption("comments", usual=1) if has_heading else ""
        return self.region(heading + self.nested(posts), "comments", unmarked)

    def advert(self, unmarked: bool) -> str:
        is_prose = self.marked and self.chance(0.8)
        content = self.blurb(unmarked) if is_prose else f"<a>{self.words(80)}</a>"
        return self.region(content, "advert", unmarked)

    def notice(self, unmarked: bool) -> str:
        return self.region(self.blurb(unmarked), "notice", unmarked)

    def form(self, unmarked: bool) -> str:
        content = f"{self.blurb(False)}<input>"
        is_named = self.marked and not unmarked
        return self.region(content, "form") if is_named else f"<form>{content}</form>"

    def footer(self, unmarked: bool) -> str:
        return self.region(
            self.blurb(unmarked) + self.maybe(self.links()), "footer", unmarked
        )

    def links(self, max_chars: int = 20) -> str:
        template = self.pick(
            "<li><a>{}</a></li>", "<a>{}</a> | ", "<a>{}</a> ", "<div><a>{}</a></div>"
        )
        links = self.several(lambda: template.format(self.words(max_chars)))
        return f"<ul>{links}</ul>" if "<li>" in template else links

    def blurb(self, unmarked: bool) -> str:
        max_chars = 100 if unmarked or not self.marked else self.pick(40, 150, 700)
        return self.pick("{}", "<p>{}</p>", "<div>{}</div>").format(
            self.words(max_chars)
        )

    def caption(self, part: str, usual: float = 0.6) -> str:
        text = (
            self.pick(*HEADINGS[part]).format(7)
            if self.chance(usual)
            else self.words(20)
        )
        return self.element(self.pick("h2", "h3"), text)

    def region(self, content: str, part: str, unmarked: bool = False) -> str:
        tag = self.pick(
            "div", "section" if self.style == SEMANTIC else "div", "div", "section"
        )
        if unmarked or not self.marked:
            is_paragraph = (
                part in ("menu", "advert")
                and content.startswith("<a>")
                and self.chance(0.3)
            )
            return self.element("p" if is_paragraph else tag, content, 0.6)
        names = [self.name(part)]
        if self.style == SEMANTIC and PARTS[part][0] and self.chance(0.75):
            tag = PARTS[part][0]
            names = names[: self.chance(0.4)]
        if part in ("advert", "notice") and "<" not in content and self.chance(0.3):
            tag = "p"
        if part in ("article", "columns"):
            names += self.states()
        names += [self.plain_name()] * self.chance(0.3)
        return f"<{tag}{self.attributes(*names)}>{content}</{tag}>"

    def element(self, tag: str, content: str, name_prob: float = 0.15) -> str:
        return f"<{tag}{self.attributes(self.plain_name()) * self.chance(name_prob)}>{content}</{tag}>"

    def nested(self, content: str, wrap_prob: float = 0.3) -> str:
        return self.element("div", content, 0.7) if self.chance(wrap_prob) else content

    def attributes(self, *names: str) -> str:
        attribute = "id" if len(names) == 1 and self.chance(0.3) else "class"
        return f' {attribute}="{" ".join(names)}"' if names else ""

    def name(self, part: str) -> str:
        prefix = [self.pick(*POSITION_WORDS, self.word(), self.word())] * self.chance(
            0.3
        )
        suffix = [self.pick(*CONTAINER_WORDS, self.word())] * self.chance(0.4)
        if part == "title":
            prefix = [self.pick("entry", "post", "article", "story")]
        return self.pick("-", "-", "_").join(
            [*prefix, self.pick(*PARTS[part][1].split()), *suffix]
        )

    def states(self) -> list[str]:
        count = self.pick(0, 0, 1, 1, 3) * self.marked
        return [
            self.pick(*STATE_CLASS_TEMPLATES).format(self.furniture_word())
            for _ in range(count)
        ]

    def topic(self) -> list[str]:
        """Generate a few topic words, one of which may also be a boilerplate keyword."""
        words = [self.word() for _ in range(self.pick(1, 1, 2))]
        if self.chance(0.6):
            heading_words = self.pick(
                *HEADINGS["sidebar"], "comments", "replies"
            ).split()
            keyword = (
                self.everyday_word() if self.chance(0.7) else heading_words[0].lower()
            )
            words.insert(self.pick(0, 0, 1), keyword)
        return words

    def any_name(self) -> str:
        return self.pick("", f"{self.word()}-") + self.pick(
            self.word(), self.everyday_word()
        )

    def plain_name(self) -> str:
        return self.pick(
            self.pick(*NEUTRAL_CLASSES), self.word(), f"{self.word()}-{self.word()}"
        )

    def furniture_word(self) -> str:
        return self.pick(*PARTS[self.pick(*BOILERPLATE_PARTS)][1].split())

    def everyday_word(self) -> str:
        """Pick an ambiguous boilerplate keyword, replacing unambiguous ad terms with a random word."""
        word = self.furniture_word()
        return self.word() if word in PARTS["advert"][1].split() else word

    def main(self, max_chars: int) -> str:
        self.main_blocks.append(self.words(max_chars))
        return self.main_blocks[-1]

    def words(self, max_chars: int) -> str:
        return f"{self.word()} {self.word()}".ljust(
            self.dice.randint(1, max_chars), "x"
        )

    def word(self) -> str:
        return "".join(self.dice.choices(ascii_lowercase, k=self.pick(1, 3, 4, 4, 5)))

    def some(self, unmarked: float, *renderers: Callable[[bool], str]) -> str:
        return "".join(
            render(self.chance(unmarked))
            for render in renderers
            if self.chance(self.busy)
        )

    def several(self, render: Callable[[], str]) -> str:
        return "".join(render() for _ in range(self.dice.randint(1, 4)))

    def maybe(self, html: str) -> str:
        return html if self.chance(0.5) else ""

    def pick[T](self, *choices: T) -> T:
        return self.dice.choice(choices)

    def chance(self, probability: float) -> bool:
        return self.dice.random() < probability
