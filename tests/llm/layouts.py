"""Synthetic web pages in various layouts, paired with their expected article text."""

from random import Random

from tests.llm import corpus

# How sections are marked up: semantic tags, descriptive classes, opaque classes or empty classes.
STYLES = ("semantic", "named", "opaque", "nameless")
BODY_STYLES = ("plain", "inner", "sections", "wrapped", "bare", "breaks")
# Maps each page section to its HTML tag and CSS class.
PAGE_SECTIONS = {
    "top": ("header", "masthead"),
    "menu": ("nav", "main-menu"),
    "notice": ("dialog", "cookie-notice"),
    "story": ("article", "post"),
    "text": ("div", "post-text"),
    "chapter": ("section", "chapter"),
    "side": ("aside", "sidebar"),
    "thread": ("section", "comments"),
    "remark": ("article", "comment"),
    "bottom": ("footer", "site-footer"),
}


def generate_page(seed: int, style: str, body_style: str) -> tuple[str, str]:
    """Generate a page and return its HTML and expected article text."""
    rng = Random(seed)

    def random_text(min_words: int, max_words: int) -> str:
        return corpus.generate_text(
            rng.randrange(1 << 30), rng.randint(min_words, max_words)
        )

    def render_links(count: int) -> str:
        return (
            "<ul>"
            + "".join(f"<li><a href=/>{random_text(1, 4)}</a>" for _ in range(count))
            + "</ul>"
        )

    def render_section(section: str, inner_html: str) -> str:
        tag, css_class = PAGE_SECTIONS[section]
        if style == "semantic":
            return f"<{tag}>{inner_html}</{tag}>"
        css_class = {
            "named": css_class,
            "opaque": f"x{list(PAGE_SECTIONS).index(section)}",
            "nameless": "",
        }[style]
        return f'<div class="{css_class}">{inner_html}</div>'

    headline = random_text(4, 9)
    blocks = []
    markup = ""
    for _ in range(rng.choice([1, 2, 3, 6])):
        texts = [random_text(25, 90) for _ in range(rng.choice([1, 1, 2, 5]))]
        templates = {
            "wrapped": "<div><p>{}</p></div>",
            "bare": "<div>{}</div>",
            "breaks": "{}<br><br>",
        }
        chapter = "".join(map(templates.get(body_style, "<p>{}</p>").format, texts))
        if body_style == "sections":
            texts.insert(0, random_text(2, 5))
            chapter = render_section("chapter", f"<h2>{texts[0]}</h2>{chapter}")
        blocks, markup = blocks + texts, markup + chapter
    article = f"<h1>{headline}</h1>" + (
        render_section("text", markup) if body_style == "inner" else markup
    )

    comments = "".join(
        render_section(
            "remark",
            f"<div><a href=/u>{random_text(1, 2)}</a> 3 May</div><p>{random_text(10, 120)}</p>",
        )
        for _ in range(rng.choice([0, 1, 3, 9]))
    )
    comments_heading = rng.choice(["", "<h3>12 Comments</h3>", "<h2>Kommentare</h2>"])
    comments_section = render_section("thread", comments_heading + comments)
    if comments_heading and rng.random() < 0.4:
        article = article + comments_section
        comments_section = ""
    sidebar = render_section(
        "side",
        f"<h3>{random_text(1, 3)}</h3><p>{random_text(10, 50)}</p>{render_links(5)}",
    )
    columns = [render_section("story", article) + comments_section, sidebar]
    rng.shuffle(columns)
    return (
        f"<html><head><title>{headline} | Daily</title></head><body>"
        + render_section("notice", f"<p>{random_text(15, 35)}</p><button>OK</button>")
        + render_section(
            "top", rng.choice(["<h1><a href=/>Daily</a></h1>", "<a href=/>Daily</a>"])
        )
        + render_section("menu", render_links(7))
        + rng.choice(["{}", "<div>{}</div>"]).format("".join(columns))
        + render_section("bottom", f"{render_links(4)}<p>{random_text(5, 25)}</p>")
    ), " ".join([headline, *blocks])
