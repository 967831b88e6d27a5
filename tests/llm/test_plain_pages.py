"""Main text of pages that do not mark their article."""

import numpy as np

from tenderlake.llm import html_text


def page(seed, article):
    """A made-up page with its article in the given element."""
    chance = np.random.default_rng(seed)
    text = lambda n: " ".join(f"word{k}" for k in chance.integers(0, 500, n))
    links = lambda n: "".join(f"<li><a href='/{k}'>{text(2)}</a></li>" for k in range(n))
    lines = [text(4), *(text(int(n)) for n in chance.integers(30, 90, chance.integers(3, 9)))]
    body = f"<h1>{lines[0]}</h1>" + "".join(f"<p>{line}</p>" for line in lines[1:])
    return f"<body><div><ul>{links(int(chance.integers(4, 9)))}</ul></div><{article}>{body}</{article}><div><p>{text(5)}</p><ul>{links(3)}</ul></div></body>", "\n".join(lines)


def test_articles_in_plain_elements_are_found():
    made = [html_text.examples(page(k, "article")[0]) for k in range(60)]
    model = html_text.boosting.fit(*(np.concatenate(x) for x in zip(*made, strict=True)), trees=30, depth=3)
    for kind in ("article", "div"):
        for k in range(100, 120):
            html, text = page(k, kind)
            assert html_text.extract(html, model) == text
