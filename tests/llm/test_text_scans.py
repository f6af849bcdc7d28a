"""License, secret and quality scans against plain Python versions, and main text of small pages."""

from __future__ import annotations

import re
from collections import Counter

import pytest

from credscope.llm.licenses import PHRASES, RULES, TAGGED_RULES, license_report, scan_licenses
from credscope.llm.main_text import extract_main_text, main_text
from credscope.llm.quality_rules import apply_quality_rules, measure_quality
from credscope.llm.secrets import redact_secrets, scan_secrets, secret_report

SCHEMA = "doc_id long, text string, score string, id string"

# All credentials below are made up for the tests.
KEY_ID = "AKIA" + "ABCDEFGH12345678"
KEY_BODY = "abcdEFGH0123" * 3 + "wxYZ"
TEXTS = [
    None, "", " \t\n", "Released under the MIT\n\nLicense. CC-BY cc by cc by", "the mit licenses and xmit license",
    "GNU General Public License, version 3 or GNU General Public License",
    'password="12345678" token: short secret = abcdefgh.token=abcdefgh', f"é🙂 {KEY_ID} then {KEY_BODY} end",
    f"only {KEY_BODY} here", "secret=token: abcdefgh " + "0123456789abcdef" * 3, "a b c a b c\na b c a b c\n\n  \nx",
    "word " * 300, "# $ % & x\nsame line\nsame line", "AKIA" * 8,
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, "clash", "clash") for i, text in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[3]], SCHEMA)


def test_licenses_match_plain_search(docs):
    rows = license_report(scan_licenses(docs)).collect()
    assert len(rows) == len(TEXTS) + 1
    for row in rows:
        text = re.sub("[A-Z]", lambda m: m[0].lower(), TEXTS[row.doc_id] or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)
        places = [(i, label) for i in range(len(words)) for phrase, label in PHRASES.items()
                  if words[i:i + len(phrase.split())] == phrase.split()]
        assert (row.n_words, row.n_base) == (len(words), len(places))
        assert (row.first_word, row.last_word) == ((places[0][0], places[-1][0]) if places else (None, None))
        assert row.base_labels == ",".join(sorted({label for _, label in places}))
        assert 0 <= row.score <= 1


def test_inner_license_match_is_suppressed(docs):
    found = {r.doc_id: [(d.label, d.start) for d in r.detections] for r in scan_licenses(docs).collect()}
    assert found[5] == [("gpl-3", 0), ("gpl", 7)]


def test_common_license_statements_are_found(spark):
    statements = {
        "# SPDX-License-Identifier: MIT": "mit", "SPDX-License-Identifier: ISC\nint x;": "isc",
        "SPDX-License-Identifier: MPL-2.0": "mpl-2.0", "SPDX-License-Identifier: EPL-2.0": "epl-2.0",
        "SPDX-License-Identifier: OFL-1.1": "ofl", "SPDX-License-Identifier: MIT-0": "mit-0",
        "SPDX-License-Identifier: (MIT OR Apache-2.0)": "apache-2.0,mit", "Under the _MPL_": "mpl", "EPL v1.0": "epl-1.0",
        "the EUPL": "eupl", "CDDL 1.1": "cddl-1.1", "SSPL": "sspl", "Business Source License 1.1": "busl-1.1",
        "BUSL-1.1": "busl-1.1", "LPPL 1.3c": "lppl-1.3c", "CeCILL-B": "cecill-b", "MPLv2": "mpl-2.0",
        "https://creativecommons.org/licenses/by-sa/4.0/": "cc-by-sa", "a simple example": "",
        "Mozilla Public License, version 1.1": "mpl-1.1", "Server Side Public License": "sspl",
        "The above copyright notice and this permission notice shall be\nincluded in all copies or substantial portions "
        "of the Software.": "mit",
    }
    docs = spark.createDataFrame(list(enumerate(statements)), "doc_id long, text string")
    found = {r.doc_id: r.labels for r in license_report(scan_licenses(docs)).collect()}
    assert {text: found[i] for i, text in enumerate(statements)} == statements


def test_every_license_sentence_passes_the_first_search(spark):
    rules = [*RULES, *TAGGED_RULES]
    assert len(rules) == len(set(rules)) > 500
    plain = [(label, pattern) for label, _, _, pattern in RULES if re.fullmatch("[a-z0-9 ]+", pattern)]
    docs = spark.createDataFrame([(i, pattern) for i, (_, pattern) in enumerate(plain)], "doc_id long, text string")
    found = {r.doc_id: r.labels.split(",") for r in license_report(scan_licenses(docs)).collect()}
    assert [plain[i] for i in found if plain[i][0] not in found[i]] == []


def test_secrets_match_plain_search(docs):
    assign = re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""")
    rows = scan_secrets(docs).collect()
    assert len(rows) == len(TEXTS) + 1
    for row in rows:
        text = TEXTS[row.doc_id] or ""
        expected = [(m.start(), 0, m.end()) for m in assign.finditer(text) if len(m[2]) >= 8] \
            + [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16] \
            + [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
        assert [(s.start, s.rank, s.end) for s in row.strong] == sorted(expected)


def test_weak_secret_needs_its_other_part(docs):
    linked = {r.doc_id: [s.kind for s in r.linked] for r in scan_secrets(docs).collect()}
    assert linked[7] == ["key_body"] and linked[8] == []


def test_long_texts_take_linear_time(spark):
    """A megabyte of made-up secrets and license names each."""
    rows = [(1, "token=abcdefgh1234 x " * 50_000), (2, "the mit license or " * 50_000)]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r.doc_id: r.n_assign for r in secret_report(scan_secrets(frame)).collect()} == {1: 50_000, 2: 0}
    assert {r.doc_id: r.n_base for r in license_report(scan_licenses(frame)).collect()} == {1: 0, 2: 50_000}
    assert {r.text for r in redact_secrets(frame).collect()} == {"[REDACTED] x " * 50_000, rows[1][1]}


def test_redaction_replaces_exactly_the_spans(docs):
    spans = {r.doc_id: r.spans for r in secret_report(scan_secrets(docs)).collect()}
    rows = redact_secrets(docs).collect()
    assert len(rows) == len(TEXTS) + 1 and set(rows[0].asDict()) == {"doc_id", "text", "score", "id"}
    for row in rows:
        assert (row.text == TEXTS[row.doc_id]) == (spans[row.doc_id] == "")
    assert next(r.text for r in rows if r.doc_id == 7) == "é🙂 [REDACTED] then [REDACTED] end"


def test_quality_counts_match_plain_counts(docs):
    rows = apply_quality_rules(measure_quality(docs)).collect()
    assert len(rows) == len(TEXTS) + 1
    for row in rows:
        text = TEXTS[row.doc_id] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        times = Counter(windows)
        repeated = {j for i, w in enumerate(windows) if times[w] > 1 for j in (i, i + 1, i + 2)}
        lines = [line for line in text.split("\n") if line.strip(" \t\n\r\x0b\x0c")]
        assert (row.n_words, row.word_chars) == (len(words), sum(map(len, words)))
        assert row.n_symbols == sum(c in "#*$%&|<>" for c in text)
        assert (row.n_dup_lines, row.n_repeat_words) == (len(lines) - len(set(lines)), len(repeated))
        assert row.base_failed == (len(words) < 50 or 2 * len(repeated) > len(words))
        assert not (row.base_failed and row.kept)


PAGE = """<html><head><title>T</title><script>var a="</p><p>no";</script></head><body><nav><ul><li><a href="/">Home</a>
</li></ul></nav><div class="ad">Buy, buy, buy. Now, please.</div><div id="cookie-notice">We use cookies.</div>
<article><h1>A &amp; B</h1><p><b>First  paragraph,<br>with\n a break.<p>Short.</p><form>name</form></article>
<section class="comments"><p>Nice article, thanks, really.</p></section><aside>Other</aside><footer>end</footer>"""


def test_main_text_leaves_surroundings_out():
    assert main_text(PAGE) == "A & B\nFirst paragraph, with a break.\nShort."


def test_main_text_without_article_element():
    body = "<div class='x'><p>" + "</p><p>".join(["One long sentence, with commas, and more of it. " * 4] * 3) + "</p></div>"
    got = main_text(f"<body><ul><li><a href='#'>Menu</a></li></ul>{body}<div>Tiny</div></body>")
    assert got.count("\n") == 2 and "Menu" not in got and "Tiny" not in got


LONG = "One long sentence, with commas, and more of it. " * 4


@pytest.mark.parametrize("page", [
    "<div><div>{0}</div><div>{0}{0}</div></div><div><p>Tiny</p></div>",
    "<div><section><h2>A</h2><p>{0}<p>Short.</section><section><h2>B</h2><p>{0}{0}</section></div><div>Tiny</div>",
])
def test_article_in_several_elements_is_whole(page):
    got = main_text(f"<body>{page.format(LONG)}</body>").split("\n")
    assert [t for t in got if len(t) > 9] == [LONG.strip(), (LONG * 2).strip()]
    assert [t for t in got if len(t) < 9] == (["A", "Short.", "B"] if "section" in page else [])


def test_scores_choose_inside_the_article():
    page = f"""<article><h1><a href='/'>Title</a></h1><p>Lead.</p><div><p>{LONG}</p><div>Buy now!</div><p>{LONG}</p>
    <ul><li><a href='/1'>First other story</a><li><a href='/2'>Second</a></ul><div><table><tr><td>1<td>2</table></div>
    <div><h3>Read next</h3><p>A teaser.</p></div><ul><li>Eggs<li>Milk</ul></div></article><div><p>{LONG}</p></div>"""
    assert main_text(page).split("\n") == ["Title", "Lead.", LONG.strip(), LONG.strip(), "1", "2", "Eggs", "Milk"]


def test_linked_paragraphs_of_an_article_stay():
    assert main_text(f"<article><a href='/'><h2>T</h2><p>{LONG}</p></a></article>") == f"T\n{LONG.strip()}"


def test_single_link_between_paragraphs_stays():
    link = "<p><a href='/t'>See the full results table</a></p>"
    assert main_text(f"<article><p>{LONG}</p>{link}<p>{LONG}</p>{link}{link}</article>").split("\n") \
        == [LONG.strip(), "See the full results table", LONG.strip()]


@pytest.mark.parametrize("name", ["google-ads", "ad-300x250", "advertisement-zone", "cookie-law-info", "top-banner"])
def test_compound_names_of_adverts_and_notices_count(name):
    page = f"<article><p>{LONG}</p><div class='{name}'><p>{LONG[:90]}</p></div><p>{LONG}</p></article>"
    assert main_text(page) == "\n".join([LONG.strip()] * 2)


def test_unwanted_elements_end_without_end_tags():
    page = f"<body><p class='notice'>Note<p>{LONG}<ul><li class='ad'>Buy<li>{LONG}</ul><p>{LONG}"
    assert main_text(f"<head><title>T</title>{page}") == main_text(f"{page}</body>") == "\n".join([LONG.strip()] * 3)
    assert main_text("<p>One <span class='share'>Share</span> and <script>1</script>two.</p>") == "One and two."


@pytest.mark.parametrize("wrapper", ["div class='content has-sidebar'", "div class='no-sidebar'", "form", "div id='banner'"])
def test_wrapper_of_the_page_is_kept(wrapper):
    page = f"<body><{wrapper}><p>{LONG}</p><p>{LONG}</p><div class='site-footer'>End, at last.</div></{wrapper.split()[0]}>"
    assert main_text(f"{page}<div class='post-comments'><p>{LONG * 9}</p></div>" if "sidebar" in wrapper else page) \
        == "\n".join([LONG.strip()] * 2)


def test_main_text_keeps_every_row(spark):
    pages = spark.createDataFrame([(1, None, "u", "x"), (2, "", None, "x"), (3, "plain", "u", "x"), (3, "plain", "u", "x"),
                                   (4, "<br><img>", "u", "x")], "page_id long, html string, url string, text string")
    rows = sorted((r.page_id, r.text) for r in extract_main_text(pages).collect())
    assert rows == [(1, ""), (2, ""), (3, "plain"), (3, "plain"), (4, "")]
    assert extract_main_text(pages.limit(0)).count() == 0
