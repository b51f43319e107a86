import random
import re
from functools import reduce
from html import unescape
from itertools import permutations

import pytest

from tests.llm.corpus import generate_words, add_conflicting_columns
from tests.support import make_df, collect_sorted_rows
from zaranda.llm.html_extraction import (
    extract_main_text,
    infer_wrappers,
    extract_page_text,
)
from zaranda.llm.html_tokens import parse_page
from zaranda.llm.queries import extract_page_texts, read_table
from zaranda.llm.wrappers import Term, generalise

MENU = '<ul><li><a href="/">Home</a><li><a href="/news">{word}</a></ul>'
TEMPLATES = {
    "semantic": (
        "<html><head><title>{title}</title><script>let end = '</p>';</script></head><body>"
        f"<header><h1>The Gazette</h1><nav>{MENU}</nav></header>"
        '<div id="cookieNotice">{noise}</div><main class="sidebar-layout"><article><h1>{title}</h1>'
        '<div class="ad-slot">{noise}</div>{body}<form><p>{noise}</p></form></article>'
        '<section class="comments">{comments}</section><aside><p>{noise}</p></aside></main>'
        "<footer>{noise}</footer></body></html>"
    ),
    "unnamed": (
        f"<div>We use cookies to count you.</div><div>{MENU}</div>"
        "<div><div><h1>{title}</h1>{body}<div>Tell your friends about this page</div></div>"
        "<div><h3>Also read</h3><p>{noise}</p></div></div><div>Copyright {word}</div>"
    ),
    "table": (
        f"<table><tr><td>{MENU}<td><h2>{{title}}</h2>{{body}}<td>{{noise}}"
        "<tr><td>All rights reserved</table>"
    ),
}


def generate_page(template, rng):
    title, noise, *paragraphs = (
        " ".join(generate_words(rng, n)) for n in (5, 8, 60, 40, 90, 3, 70)
    )
    paragraphs = paragraphs[: rng.randint(1, 5)]
    comments = (
        f"<article><p>{' '.join(generate_words(rng, 300))}</p></article>"
        * rng.randint(0, 3)
    )
    body = "".join(f"<p>{paragraph}" for paragraph in paragraphs)
    html = template.format(
        title=title, noise=noise, body=body, comments=comments, word=noise[:6]
    )
    return html, "\n".join([title, *paragraphs])


def make_pages_df(spark, rows):
    return add_conflicting_columns(
        make_df(spark, rows, "page_id long, url string, html string")
    )


def build_wrapper(*htmls):
    return reduce(generalise, (parse_page(html)[0] for html in htmls))


def test_mismatches_generalise_to_slots_optionals_and_repeats():
    wrapper = build_wrapper(
        "<h1>Shop</h1><h2>Ann</h2><dl><dt>a<dd>1</dl>",
        "<h1>Shop</h1><div>Sale</div><h2>Bo</h2><dl><dt>b<dd>2<dt>c<dd>3</dl>",
    )
    assert str(wrapper) == (
        "<page><h1>#text</h1>(<div>#text</div>)?<h2>#slot</h2>"
        "<dl>(<dt>#slot</dt><dd>#slot</dd>)+</dl></page>"
    )
    assert Term.from_json(wrapper.to_json()) == wrapper


def test_wrapper_matches_all_source_pages():
    rng = random.Random(8)
    fragments = [
        "<p>",
        "<div>",
        "</div>",
        "<h2>x</h2>",
        "<ul><li>y",
        "<li>z",
        "</ul>",
        "text<br>",
    ]
    for _ in range(500):
        htmls = [
            "".join(rng.choices(fragments, k=rng.randint(0, 12))) for _ in range(4)
        ]
        wrapper = generalise(build_wrapper(*htmls[:2]), build_wrapper(*htmls[2:]))
        for html in htmls:
            assert re.fullmatch(
                str(wrapper).replace("#slot", "#text"), str(build_wrapper(html))
            )


@pytest.mark.parametrize(
    "html, text",
    [
        (
            "<p>a &amp; <b>b</b>c\n\t&#233;&lt;p&gt; </p><p> </p>d<br>e",
            "a & bc é<p>\nd\ne",
        ),
        ('<p title="a > b">1 < 2<!-- <p>no --> holds<style>p {}', "1 < 2 holds"),
        ('<p>Buy <span class="ad">shoes</span>bread<p hidden>no', "Buy bread"),
        ("<nav>menu</nav><footer>end</footer>", ""),
        ("<div>" * 5000 + "deep", "deep"),
        ("<p>cut off <a href='x", "cut off"),
        ('<article class="post tag-menu"><p>Soup', "Soup"),
        (f"<div><h1>Title</h1><div><p>{'a' * 9000}", f"Title\n{'a' * 9000}"),
    ],
    ids=[
        "references",
        "markup",
        "hidden",
        "no article",
        "nested",
        "cut",
        "topic",
        "long body",
    ],
)
def test_extracts_page_text_without_wrapper(html, text):
    assert extract_page_text(html) == text


@pytest.mark.parametrize("depth", [63, 70, 3000])
@pytest.mark.parametrize(
    "template",
    [
        '{down}<nav>menu</nav><p>Buy <span class="ad">shoes</span>bread<footer>end</footer>',
        '<div class="comments">{down}first{up}second</div><p>Buy bread',
        "{down}<aside>{down}also{up}read</aside><p>Buy bread",
        "{down}<article>{down}<nav>menu</nav><p>Buy bread</article><p>By",
        "{down}<form>{down}<h1>Buy bread</h1><nav>menu</nav></form>",
        "{down}<header>{down}<h1>Us</h1></header><p>Buy bread",
        "{down}<main>{down}<header><h1>Us</h1></header><p>Buy bread",
        "<p>Buy bread</p>{down}{replies}",
    ],
    ids=[
        "furniture",
        "end tags",
        "aside",
        "article",
        "form",
        "header",
        "main",
        "replies",
    ],
)
def test_deeply_nested_elements_preserve_semantics(template, depth):
    replies = '<div class="reply">no' * depth
    html = template.format(down="<div>" * depth, up="</div>" * depth, replies=replies)
    wrapper_json = build_wrapper(html, html).to_json()

    assert (
        extract_page_text(html)
        == extract_page_text(html, Term.from_json(wrapper_json))
        == "Buy bread"
    )


@pytest.mark.parametrize("max_terms", [2000, 60])
def test_extracts_articles_with_and_without_semantic_markup(spark, max_terms):
    rng = random.Random(9)
    pages = [
        (host, *generate_page(TEMPLATES[host], rng)) for host in list(TEMPLATES) * 30
    ]
    rows = [
        (n, f"https://{host}.example/{n}", html)
        for n, (host, html, _) in enumerate(pages)
    ]
    pages_df = make_pages_df(spark, rows).repartition(5)

    result_df = extract_main_text(pages_df, infer_wrappers(pages_df, max_terms))

    assert collect_sorted_rows(result_df, "page_id", "text") == [
        (n, text) for n, (*_, text) in enumerate(pages)
    ]


@pytest.mark.parametrize(
    "layout",
    [
        '<article class="NAME"><h1>{title}</h1>{body}</article>',
        '<div class="site NAME"><article><h1>{title}</h1>{body}</article></div>',
        '<div class="NAME"><h1>{title}</h1>{body}<div>Tell your friends</div></div>',
        '<table class="NAME"><tr><td><h2>{title}</h2>{body}<td>{noise}</table>',
    ],
    ids=["article", "ancestor", "container", "untitled"],
)
def test_extracts_articles_from_multiple_layouts_on_same_host(layout):
    rng = random.Random(10)
    template = f"<nav>{MENU}</nav>{layout}<section><p>{'{noise} ' * 7}</section>"
    class_names = ["post"] * 90 + ["page"] * 10
    pages = [
        generate_page(template.replace("NAME", class_name), rng)
        for class_name in class_names
    ]
    wrapper = build_wrapper(*(html for html, _ in pages))

    assert sum(extract_page_text(html, wrapper) == text for html, text in pages) == 100


@pytest.mark.parametrize(
    "common, rare",
    [
        *permutations(TEMPLATES.values(), 2),
        (
            "<article><h1>{title}</h1>{body}</article>",
            "<div><h1>{title}</h1>{body}</div><article><p>{noise}</article>",
        ),
    ],
    ids=[*map("-".join, permutations(TEMPLATES, 2)), "teaser"],
)
def test_extracts_articles_from_unrelated_templates_on_same_host(common, rare):
    rng = random.Random(13)
    pages = [generate_page(template, rng) for template in ([common] * 9 + [rare]) * 10]
    htmls = [html for html, _ in pages]
    merged_wrapper = reduce(
        generalise, (build_wrapper(*htmls[partition::7]) for partition in range(7))
    )

    for wrapper in (build_wrapper(*htmls), merged_wrapper):
        assert (
            sum(extract_page_text(html, wrapper) == text for html, text in pages) == 100
        )


def test_long_optional_section_does_not_replace_article_text():
    rng = random.Random(11)
    texts = [" ".join(generate_words(rng, 40)) for _ in range(20)]
    htmls = [f"<div><p>{text}</div>" for text in texts]
    htmls[0] += f"<section><p>{' '.join(generate_words(rng, 400))}</section>"
    wrapper = build_wrapper(*htmls)

    assert all(
        text in extract_page_text(html, wrapper) for html, text in zip(htmls, texts)
    )


@pytest.mark.parametrize("partitions", [1, 7])
@pytest.mark.parametrize("cause", ["long menu", "many layouts"])
def test_wrapper_exceeding_max_terms_includes_all_pages(spark, cause, partitions):
    rng, pages = random.Random(12), []
    for page_index in range(40):
        class_name, n_links = (
            ("a", 1500) if cause == "long menu" else ("abcdefgh"[page_index % 8], 200)
        )
        menu = "".join(
            f'<li><a href="/{link}">Topic {link}</a>' for link in range(n_links)
        )
        template = (
            f'<div class="{class_name}"><ul>{menu}</ul>{TEMPLATES["unnamed"]}</div>'
        )
        pages.append(("large", *generate_page(template, rng)))
    pages += [("small", *generate_page(TEMPLATES["unnamed"], rng)) for _ in range(5)]
    rows = [
        (n, f"https://{host}.example/{n}", html)
        for n, (host, html, _) in enumerate(pages)
    ]
    pages_df = make_pages_df(spark, rows).repartition(partitions)

    wrappers_df = infer_wrappers(pages_df)
    result_df = extract_main_text(pages_df)

    assert collect_sorted_rows(result_df, "page_id", "text") == [
        (n, text) for n, (*_, text) in enumerate(pages)
    ]
    large_wrapper, small_wrapper = (
        Term.from_json(wrapper_json)
        for _, wrapper_json in collect_sorted_rows(wrappers_df)
    )
    assert (large_wrapper.seen, small_wrapper.seen) == (40, 5)
    assert large_wrapper.size() > 2000


def test_handles_invalid_rows_duplicates_and_long_pages(spark):
    lines = [f"line {i}" for i in range(20_000)]
    rows = [(None, None, "<p>lost"), (1, "https://a.example", None), (2, "no url", "")]
    rows += [(3, "https://copies.example", "<h1>Same</h1><p>every time")] * 6
    rows += [(4, "https://a.example/long", "<p>".join(lines))]

    result = collect_sorted_rows(
        extract_main_text(make_pages_df(spark, rows)), "page_id", "text"
    )

    duplicates = [(3, "Same\nevery time")] * 6
    assert result == [
        (None, "lost"),
        (1, ""),
        (2, ""),
        *duplicates,
        (4, "\n".join(lines)),
    ]
    assert extract_main_text(make_pages_df(spark, [])).collect() == []


def test_extracts_article_element_from_sample_pages(spark, sample_archive):
    expected = []
    for page_id, url, html in collect_sorted_rows(
        read_table(spark, sample_archive, "pages")
    ):
        article = re.search("<article>(.*)</article>", html, re.S)[1]
        blocks = (
            " ".join(unescape(block).split()) for block in re.split("<[^>]*>", article)
        )
        text = "\n".join(filter(None, blocks))
        expected.append((page_id, url, text, len(text)))
    assert collect_sorted_rows(extract_page_texts(spark, sample_archive)) == expected
