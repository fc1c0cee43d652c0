"""Tests for main-text extraction from synthetic HTML pages with various layouts."""

import html
import itertools
import math
import re

import pyarrow.parquet as pq
import pytest

from cohortwatch.llm import html_extraction, jobs
from cohortwatch.llm.html_extraction import extract_main_text
from cohortwatch.llm.html_paths import extract_tag_paths
from tests.comparing import collect_sorted_rows
from tests.llm.samples import collect_and_check, random_text, with_passthrough_columns

ONE, TWO, THREE, ASIDE = (
    f"{random_text(i, 15)}, {random_text(i + 5, 15)}. {random_text(i + 9, 15)}."
    for i in range(4)
)
BODY = f"<p>{ONE}</p><p>{TWO}</p><p>{THREE}</p>"
MENU = "<ul>" + '<li><a href="/">Some section</a></li>' * 9 + "</ul>"
TOPICS = ["".join(letters) for letters in itertools.product("bcfgjk", "bcfgjkqvwx")]
CHAPTERS = "".join(f"<h2 id='{topic}'>On {topic}</h2><p>{ONE}</p>" for topic in TOPICS)
CHAPTER_BLOCKS = [block for topic in TOPICS for block in (f"On {topic}", ONE)]
ITEMS = ["".join(letters) for letters in itertools.product("bcfgjkqvwx", repeat=2)]
THREAD = f"<p>{ASIDE}</p>" * 12

CASES = {
    **{
        f"a hundred items, each with its own {attribute}": (
            f"<article>{BODY}<ul>"
            + "".join(f"<li {attribute}='{item}'>{item}</li>" for item in ITEMS)
            + "</ul></article>",
            [ONE, TWO, THREE, *ITEMS],
        )
        for attribute in ("id", "class")
    },
    **{
        f"an article in a wrapper named {name}": (
            f"<div class='{name}'><article>{BODY}</article></div><div>Bye</div>",
            [ONE, TWO, THREE],
        )
        for name in ("page nav-closed", "menu-wrapper")
    },
    "sections whose topics sound like furniture": (
        f"<article><h1>Title</h1>{BODY}<section id='related-work'><h2>Related work</h2><p>Little.</p></section>"
        "<section id='social-history'><p>None.</p></section><section id='discussion'><p>So.</p></section>"
        f"<div class='related-posts'><p>{ASIDE}</p></div></article>",
        ["Title", ONE, TWO, THREE, "Related work", "Little.", "None.", "So."],
    ),
    "a heading that links to itself": (
        f"<h2><a href='#m'>Methods</a></h2>{BODY}",
        ["Methods", ONE, TWO, THREE],
    ),
    "comments in a listing": (
        f"<article>{BODY}<pre>x <span class='hljs-comment'># one</span> <i class='comment'># two</i></pre></article>",
        [ONE, TWO, THREE, "x # one # two"],
    ),
    **{
        f"a long thread named {name} after a short {tag}": (
            f"<{tag}><h1>Title</h1>{BODY}</{tag}><div id='{name}'>{THREAD}</div>",
            ["Title", ONE, TWO, THREE],
        )
        for tag, name in itertools.product(
            ("article", "div"), ("discussion", "", "zone")
        )
    },
    "comments that are articles": (
        f"<article><h1>Title</h1>{BODY}</article><div id='comments'>{f'<article>{THREAD}</article>' * 2}</div>",
        ["Title", ONE, TWO, THREE],
    ),
    "a headline apart from its text": (
        f"<div><div class='a'><h1>Title</h1></div><div class='b'>{BODY}<div><div><h3>End</h3></div></div></div></div>",
        ["Title", ONE, TWO, THREE, "End"],
    ),
    "declared furniture that outweighs the article": (
        f"<header><h1>Site</h1></header><nav>{MENU}</nav><div id='cookieNotice'><p>{ASIDE}</p></div><main><article>"
        "<header><h1><a href='/'>Title</a></h1></header>"
        "<div class='text'><p>Brief.<span class='ad'>Buy!</span></p></div>"
        f"<section class='comments'>{BODY * 9}</section></article><aside>{BODY}</aside></main><form>{ASIDE}</form>",
        ["Title", "Brief."],
    ),
    "regions that only the ratios tell apart": (
        f"<body class='has-sidebar'><div class='a'>{MENU}</div><div class='b'><p>We count visits, sorry.</p></div>"
        f"<div class='c'><h2>Title</h2>{BODY}<ul><li>one<li>two</ul><blockquote><p>Said</p></blockquote>"
        "<p class='e'><a href='/'>Read another story</a></p></div>"
        "<div class='d'><p>Nice, thanks.</p><p>I disagree.</p></div><div>All rights kept.</div></body>",
        ["Title", ONE, TWO, THREE, "one", "two", "Said"],
    ),
    "sixty headings with their own ids, then a list and a quote": (
        f"<article>{CHAPTERS}<ul><li>one<li>two</ul><blockquote>Said</blockquote><p>{TWO}</p></article><div>Bye</div>",
        [*CHAPTER_BLOCKS, "one", "two", "Said", TWO],
    ),
    "a late heading beyond a long glossary": (
        f"<article>{CHAPTERS}<dl>{'<dt>term<dd>sense' * 40}</dl><h3>Thanks</h3></article>",
        [*CHAPTER_BLOCKS, *["term", "sense"] * 40, "Thanks"],
    ),
    "a form around the whole page": (
        f"<body><form><nav>{MENU}</nav><div><h1>Title</h1>{BODY}</div><div class='comments'>{BODY * 3}</div></form>",
        ["Title", ONE, TWO, THREE],
    ),
    "frames named after the furniture beside them": (
        f"<div class='content-sidebar-wrap'><article class='comments-open'><h1>Title</h1>{BODY}</article>"
        f"<div class='sidebar'><h1>About</h1><p>{ASIDE}</p></div></div><div>All rights kept.</div>",
        ["Title", ONE, TWO, THREE],
    ),
    "the only headline is the site's, in a sidebar": (
        f"<div class='sidebar'><h1>Site</h1><p>{ASIDE}</p></div><div><h2>Title</h2>{BODY}</div>",
        ["Title", ONE, TWO, THREE],
    ),
    "a form with a headline and nothing else": (
        "<form><h1>Sign in</h1><label>Name</label></form>",
        [],
    ),
    "a table as layout": (
        f"<table><tr><td class='l'>{MENU}Since 1999<td class='r'>{BODY}<tr><td>Write to us</table>",
        [ONE, TWO, THREE],
    ),
    "text straight in a container": (
        f"<div>Welcome</div><div class='x'>{ONE}<br>{TWO}</div>",
        [f"{ONE} {TWO}"],
    ),
    "references, white space and inline markup": (
        "<title>No</title><style>p{}</style><p> a&amp;b&nbsp;\n&#233;&lt;p&gt; <b>un</b>broken<!-- <p>no -->"
        "<script>x='</p>'</script><i hidden>no</i></p>",
        ["a&b é<p> unbroken"],
    ),
    "tags left open or closed twice": (
        "<div><p><b>one<br><p>two</p></p></span><![x]><p>one",
        ["one", "two", "one"],
    ),
    "two equally good regions": (
        f"<div class='a'>{ONE}</div><div class='b'>{ONE}</div>",
        [ONE, ONE],
    ),
    "references of thousands of digits": (
        f"<p>&#{'9' * 5000}; &#{'0' * 5000}233; &#00;",
        ["\ufffd é \ufffd"],
    ),
    "oddly ended comments": (
        "<p>one<!--><p>two<!-- no --!><p>1 < 2 &amp",
        ["one", "two", "1 < 2 &"],
    ),
    **{
        f"cut off in many {opener}": (BODY + opener * 100_000, [ONE, TWO, THREE])
        for opener in ("<!--", "<a ", "</")
    },
    "very deep": ("<div>" * 20_000 + ONE, [ONE]),
    "very long": (f"<article>{BODY * 4000}</article>", [ONE, TWO, THREE] * 4000),
    "no markup": ("just text", ["just text"]),
    "no article": (f"<nav>{MENU}</nav>{MENU}<footer>{ASIDE}</footer>", []),
    "empty": ("", []),
    "null": (None, []),
}


@pytest.fixture(scope="module")
def extracted(spark) -> list[dict]:
    rows = [(None, name, page, "old") for name, (page, _) in CASES.items()] * 2
    pages_df = spark.createDataFrame(
        rows, "page_id bigint, url string, html string, text string"
    )
    return collect_and_check(extract_main_text(with_passthrough_columns(pages_df)))


@pytest.mark.parametrize("name", CASES)
def test_extracts_main_text_from_layout(extracted, name):
    assert [row["text"] for row in extracted if row["url"] == name] == [
        "\n\n".join(CASES[name][1])
    ] * 2


def reference_scores(page: str) -> list[float]:
    parsed = extract_tag_paths(page)
    ratios = []
    weights = []
    for path in parsed["paths"]:
        text = "".join(parsed["blocks"][node] for node in path["nodes"])
        link_density, n_punctuation = path["link_chars"] / len(text), len(
            re.findall(html_extraction.PUNCTUATION, text)
        )
        ratios.append(
            [
                total * (1 - link_density) / math.sqrt(len(path["nodes"]))
                for total in (len(text), n_punctuation + 1)
            ]
        )
        hint_weight = html_extraction.HINT_WEIGHTS.get(path["hint"], 1)
        weights.append(
            hint_weight
            * html_extraction.POSITION_WEIGHTS.get(path["standing"], 1)
            * (1 - link_density**2)
        )

    def score_path(path_id: int, peer_ids: list[int]) -> float:
        return weights[path_id] * math.prod(
            math.log1p(max(ratios[i][feature] for i in peer_ids)) for feature in (0, 1)
        )

    top_region = max(
        parsed["regions"],
        key=lambda region: max(score_path(i, [i]) for i in region["paths"]),
        default=None,
    )
    scores = []
    for path_id, path in enumerate(parsed["paths"]):
        uses_top_region = (
            path["standing"] == "headline"
            or top_region["start"] <= path["place"] < top_region["end"]
        )
        scores.append(
            score_path(
                path_id,
                parsed["regions"][path["region"]]["paths"]
                + top_region["paths"] * uses_top_region,
            )
        )
    return scores


def test_scores_match_reference_implementation(extracted):
    for row in extracted:
        assert [path["score"] for path in row["tag_paths"]] == pytest.approx(
            reference_scores(row["html"] or "")
        )


def test_zero_threshold_keeps_all_blocks(spark):
    page = CASES["declared furniture that outweighs the article"][0]
    row = extract_main_text(
        spark.createDataFrame([(page,)], "html string"), threshold=0
    ).first()
    assert (
        row.text == "\n\n".join(extract_tag_paths(page)["blocks"]) and ASIDE in row.text
    )


def test_tag_path_output_size_is_linear_for_deeply_nested_page():
    leaves = "".join(
        f"<p class='{''.join(name)}'>x</p>"
        for name in itertools.product("bcfgjkqvwx", repeat=3)
    )
    page = f"<div class='{'wide-' * 20}'>" * 600 + leaves
    parsed = extract_tag_paths(page)
    assert len({path["place"] for path in parsed["paths"]}) == 1000 and len(
        repr(parsed)
    ) < 10 * len(page)


def test_empty_input(spark):
    assert extract_main_text(spark.createDataFrame([], "html string")).collect() == []


def test_job_extracts_articles_from_sample_data(spark, sample_dir):
    expected = []
    for page in pq.read_table(f"{sample_dir}/pages.parquet").to_pylist():
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        )
        text = "\n\n".join(
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        )
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert collect_sorted_rows(jobs.main_texts(spark, sample_dir)) == sorted(
        expected, key=repr
    )

    strip_hints_expr = r"""regexp_replace(regexp_replace(html, ' class="[^"]*"', ''), '<(/?)(nav|footer)>', '<$1div>') AS html"""
    no_hints_df = extract_main_text(
        spark.read.parquet(f"{sample_dir}/pages.parquet").selectExpr(
            "page_id", strip_hints_expr
        )
    )
    assert dict(no_hints_df.select("page_id", "text").collect()) == {
        page_id: text for page_id, _, text, _ in expected
    }
