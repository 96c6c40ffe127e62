"""Synthetic pages in site generator and CSS framework markup, with misleading classes and ids."""

import re

_PARAGRAPHS = {
    "one": "The harbour board met on Tuesday and, after a long debate, agreed to rebuild the old "
    "pier before the winter storms arrive. Work begins in May.",
    "two": "Fishing crews welcomed the plan, although several said that the berths would still be "
    "too shallow for the larger boats at low tide.",
    "three": "The money comes from a regional fund. If it runs short, the lighthouse will have to "
    "wait another year for its paint, the treasurer said.",
}
_PARTS = {
    "menu": "<nav><a href=/>Home</a> <a href=/n>News</a> <a href=/a>About us</a></nav>",
    "small_print": "Printed and published by the Harbour Press, 4 Quay Street.",
    "remark": "I have fished here for thirty years, and nobody ever asked me about the pier.",
}

# Square brackets mark the expected main text.
_TEMPLATES = {
    "ruled headings": """{menu}<main class="container"><article class="blog-post">
        <h1 class="display-5 mb-1">[Pier to be rebuilt]</h1><p>[{one}]</p>
        <h2 class="pb-2 border-bottom">[On the quay]</h2><p>[{two}]</p></article></main>
        <footer class="py-5 text-center text-muted"><p>{small_print}</p></footer>""",
    "spaced paragraphs": """{menu}<article><h1 class="margin-top-0">[Pier to be rebuilt]</h1>
        <p class="margin-bottom-2">[{one}]</p><p class="margin-bottom-2">[{two}]</p>
        <div class="padding-bottom-4"><p>[{three}]</p></div></article>""",
    "utility classes only": """<div class="sticky top-0 text-sm">{menu}</div><div class="mx-auto">
        <h1 class="text-3xl font-bold">[Pier to be rebuilt]</h1>
        <p class="text-gray-700 md:text-lg">[{one}]</p><p class="text-gray-700">[{two}]</p></div>
        <div class="text-xs text-center"><p class="text-gray-400">{small_print}</p></div>""",
    "aligned cells": """{menu}<article><h1>[Tides]</h1><p>[{one}]</p><table>
        <tr><td class="align-bottom">[Monday]<td class="align-bottom">[4.1 m]
        <tr><td class="align-bottom">[Tuesday]<td class="align-bottom">[3.9 m]</table></article>""",
    "topics as classes": """{menu}<main><h1 class="page-title">[Pier to be rebuilt]</h1>
        <div class="post-71 post type-post category-legal tag-advertising tag-social-media">
        <p>[{one}]</p><p>[{two}]</p></div>
        <div id="comments"><h2>Comments</h2><div class="comment"><p>{remark}</p></div></div>
        </main>""",
    "anchored headings": """{menu}<article class="markdown-body"><h1 id="pier">[Pier]</h1>
        <p>[{one}]</p><h2 id="social-impact">[Social impact]</h2><p>[{two}]</p>
        <h2 id="cookies">[Cookies]</h2><p>[{three}]</p></article>""",
    "anchors inside headings": """{menu}<div id="content"><h1>[Pier]</h1><p>[{one}]</p>
        <h2><span id="In_popular_culture">[In popular culture]</span></h2><p>[{two}]</p></div>""",
    "sections named after their headings": """{menu}<div class="body" role="main">
        <section id="pier"><h1>[Pier]</h1><p>[{one}]</p>
        <section id="the-search-for-funds"><h2>[The search for funds]</h2><p>[{three}]</p></section>
        <section id="side-effects"><h2>[Side effects]</h2><p>[{two}]</p></section></section></div>
        <section id="comments"><h2>Comments</h2><p>{remark}</p></section>""",
    "permalinks": """{menu}<main><h1>[Pier]<a class="headerlink" href="#pier">¶</a></h1>
        <p>[{one}]</p><h2><a class="header-anchor" href="#quay">#</a> [On the quay]</h2>
        <p>[{two}]</p></main>""",
    "icons and hints for screen readers": """{menu}<article><h1>[Pier to be rebuilt]</h1>
        <p>[{one}]<span class="sr-only"> (opens in a new tab)</span></p>
        <p><i class="material-icons" aria-hidden="true">anchor</i> [{two}]</p>
        <p class="d-none">Thank you for voting.</p>
        <p class="d-none d-md-block">[{three}]</p></article>""",
    "highlighted code": """{menu}<article><h1>[Tide tables]</h1><p>[{one}]</p>
        <pre><code><span class="token comment">[# heights are in metres]</span></code></pre>
        <p>[{two}]</p></article>""",
    "remarks named after their heading": """{menu}<article><h1>[Pier to be rebuilt]</h1>
        <p>[{one}]</p><p>[{two}]</p>
        <section id="reader-comments"><h2>Reader comments</h2><p>{remark}</p></section>
        </article>""",
}


def framework_pages() -> dict[str, tuple[str, str]]:
    """Return a mapping of template name to (HTML, expected main text)."""
    annotated_pages = {
        name: page.format(**_PARAGRAPHS, **_PARTS) for name, page in _TEMPLATES.items()
    }
    return {
        name: (re.sub(r"[\[\]]", "", page), "\n\n".join(re.findall(r"\[(.*?)\]", page)))
        for name, page in annotated_pages.items()
    }
