"""Tests for main text extraction. All HTML pages, including malformed ones, are synthetic."""

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tallyhouse.llm.main_text import extract_main_text, html_to_main_text
from tallyhouse.session import create_metadata_df
from tests.comparing import collect_sorted
from tests.llm.made_up import generate_text

A, B, C = (
    f"{generate_text(30, seed)}, {generate_text(30, -seed)}." for seed in (1, 2, 3)
)
LINKS = "".join(
    f'<li><a href="/{n}">{generate_text(6, n)}, more</a>' for n in range(30)
)

PAGES = {
    "declared furniture": (
        f"""<head><title>Site</title><script>x = "</p>"</script><header><h1>Site</h1></header>
        <nav>Home</nav><div class="cookie-notice">{C}</div><article><h1>Title</h1><p>{A}
        <div class=ad>Buy</div><form><p>Subscribe</form><p>{B}</p><p hidden>No</p>
        <section id="comments"><article><p>{C}<p>{C}<p>{C}</article></section></article>
        <aside>{C}</aside><footer>&copy; us</footer>""",
        f"Title {A} {B}",
    ),
    "no hints at all": (
        f"<div><ul>{LINKS}</ul></div><div><p>{A}<p>Yes.<p>{B}</div><div><p>Imprint</div>",
        f"{A} Yes. {B}",
    ),
    "an article in sibling containers": (
        f"<div><div><p>{A}<p>{B}</div><div><ul>{LINKS}</ul></div><div><p>{C}</div><p>End.</div>",
        f"{A} {B} {C} End.",
    ),
    "a layout table": (f"<table><tr><td>{LINKS}<td>{A}<br><br>{B}</table>", f"{A} {B}"),
    "a wrapper with a misleading name": (
        f'<form><div class="sidebar-layout"><main><p>{A}</main><div class=sidebar>{B}</div></div>',
        A,
    ),
    "the article's own header": (
        f"<article><header><h1>Title</h1><p>By us</header><div><p>{A}<p>{B}</div></article>",
        f"Title {A} {B}",
    ),
    "inline markup and references": (
        "<p> caf&eacute;&nbsp;\n un<b>believ</b>able <a href=x>&#x1F600;</a><br>&amp;lt;<!--no-->",
        "café unbelievable 😀 &lt;",
    ),
    "equal containers far apart": (
        "".join(f"{'<div>' * 7}<p>{word}{'</div>' * 7}" for word in ("first", "other")),
        "first",
    ),
    "only furniture": (f"<nav>Home</nav><ul>{LINKS}</ul><footer>{A}</footer>", ""),
    "what the parser would refuse": (f"<![odd]><p>a&#{'9' * 5000};b", "a\ufffdb"),
    "no markup": ("just text", "just text"),
    "very deep and long": (
        "<div>" * 20_000 + f"<p><b>{A}" * 3000,
        " ".join([A] * 3000),
    ),
}


@pytest.mark.parametrize("case", PAGES)
def test_extracts_article_without_boilerplate(case):
    html, expected = PAGES[case]
    assert html_to_main_text(html) == expected


TAGS = "html head body p a h1 li td div svg select header article form main script br".split()
FRAGMENTS = [
    *(f"<{slash}{tag}>" for tag in TAGS for slash in ("", "/")),
    "<![x",
    "<!--",
    "&#",
    "<",
]


@given(st.lists(st.sampled_from([*FRAGMENTS, "t", "<a href class>"])).map("".join))
def test_malformed_html_yields_normalised_text(html):
    assert (text := html_to_main_text(html)) == " ".join(text.split())


def test_handles_nulls_duplicates_column_collisions_and_empty_input(spark):
    rows = [(1, "old", f"<p>{A}")] * 2 + [(None, None, None), (2, "old", "")]
    pages_df = create_metadata_df(spark, rows, "page_id long, text string, html string")
    assert collect_sorted(extract_main_text(pages_df)) == [
        (None, ""),
        (1, A),
        (1, A),
        (2, ""),
    ]
    assert extract_main_text(pages_df.limit(0)).collect() == []
