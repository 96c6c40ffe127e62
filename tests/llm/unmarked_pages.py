"""Synthetic HTML pages without semantic markup, in several layout families."""

from random import Random

from tests.llm.corpora import generate_text

# Each template holds the main text in ``{article}``, or split into ``{opening}`` and ``{rest}``.
LAYOUT_FAMILIES = {
    "three cells": "<table><tr><td>{links}</td><td>{article}</td><td>{note}</td></tr></table>",
    "cells in rows": """<table><tr><td colspan=2>{name}<tr><td>{note}<td>{article}
        <tr><td colspan=2>{links}</table>""",
    "columns": "<div><div>{links}</div><div>{article}</div><div><p>{note}</p></div></div>",
    "stacked boxes": "<div>{name}</div><div>{links}</div><div>{article}</div><div>{note}</div>",
    "remarks": "<div>{links}</div><div><div>{article}</div><div>{remarks}</div></div>",
    "nothing else": "<div><div>{article}</div></div>",
    "sections": "<p>{links}</p><div><section>{opening}</section><section>{rest}</section></div>",
    "boxed opening": "<div>{links}</div><div><div>{opening}</div>{rest}</div><div>{links}</div>",
    "nested tables": """<table><tr><td>{links}<td><table><tr><td>{article}</table><td>{note}
        </table>""",
}


def make_unlabelled_page(family: str, seed: int) -> tuple[str, str]:
    """Generate a page in the given layout family and return its HTML and expected main text."""
    rng = Random(seed)

    def make_sentence(min_words: int, max_words: int) -> str:
        return " ".join(
            generate_text(
                rng.getrandbits(32), rng.randint(min_words, max_words)
            ).split()
        )

    def make_paragraph(max_sentences: int) -> str:
        return " ".join(
            f"{make_sentence(5, 18)}." for _ in range(rng.randint(1, max_sentences))
        )

    def make_link() -> str:
        return f"<a href=/>{make_sentence(1, 2)}</a>"

    headline = make_sentence(2, 8)
    paragraphs = [make_paragraph(6) for _ in range(rng.randint(1, 8))]
    blocks = [f"<h1>{headline}</h1>", *(f"<p>{text}</p>" for text in paragraphs)]
    html = LAYOUT_FAMILIES[family].format(
        article="".join(blocks),
        opening="".join(blocks[:2]),
        rest="".join(blocks[2:]),
        name=make_sentence(1, 3),
        note=make_paragraph(2),
        links=rng.choice(["<br>", " ", " | "]).join(
            make_link() for _ in range(rng.randint(2, 8))
        ),
        remarks="".join(
            f"<div>{make_link()}<p>{make_paragraph(3)}</div>"
            for _ in range(seed % 4 + 1)
        ),
    )
    return html, "\n\n".join([headline, *paragraphs])
