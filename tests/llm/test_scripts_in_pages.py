"""Main text of pages whose scripts, styles and templates hold signs that look like tags."""

import numpy as np
import pytest

from tenderlake.llm import html_text
from tests.llm.test_plain_pages import page

#: Made-up elements that are no text of the page, with signs that could be mistaken for tags.
NOISE = [
    "<script>for(i=0;i<n;i++){if(a<b)x('<p>')}</script>",
    "<SCRIPT type='module'>if (a<b && c>d) document.write(\"<div class='x'>\")</SCRIPT >",
    "<style>a::before{content:'<'}</style>",
    "<script>var s='</scripty><b';</script>",
    "<svg><title>a<b</title><path d='M0 0'/></svg>",
    "<select><option>one<option>two</select>",
    "<textarea><p>draft</textarea>",
    "<iframe src='x'></iframe><button>Go <b>on</b></button>",
]


@pytest.fixture(scope="module")
def model():
    made = [html_text.examples(page(k, "article")[0]) for k in range(60)]
    return html_text.boosting.fit(*(np.concatenate(x) for x in zip(*made, strict=True)), trees=30, depth=3)


@pytest.mark.parametrize("noise", NOISE)
def test_articles_after_and_around_them_are_whole(model, noise):
    for k in range(200, 240):
        html, text = page(k, "article" if k % 2 else "div")
        assert html_text.extract(noise + html, model) == text
        assert html_text.extract(html.replace("</h1>", "</h1>" + noise, 1), model) == text


def test_a_script_without_an_end_hides_only_what_follows(model):
    html, text = page(300, "article")
    assert html_text.extract(html + "<script>if(a<b){", model) == text
    assert html_text.extract("<script>if(a<b){" + html, model) == ""
