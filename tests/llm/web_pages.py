"""Hand-written HTML pages modeled on common site layouts. All names and text are fictional."""

from tests.llm.corpora import generate_text

HEADLINE = "River levels fall after a dry spring"
NAV_LINKS = "".join(
    f'<li><a href="/{label}">{label}</a></li>'
    for label in ("Home", "World", "Sport", "Contact")
)
READER_COMMENT = (
    "I have lived by this river for thirty years, and never seen it so low. " * 3
)
COPYRIGHT_NOTICE = "&copy; 2031 The Daily Example. All rights reserved."
COOKIE_NOTICE = "We use cookies to improve your experience on this site."

# ``{headline}``, ``{first}`` and ``{rest}`` hold the article; everything else is boilerplate.
TEMPLATES = {
    "semantic": f"""<!DOCTYPE html><html><head><title>{{headline}} - Daily Example</title>
        <script>if (a < b) document.write("</p><p>no");</script></head><body>
        <header><h1><a href="/">Daily Example</a></h1><p>News that matters</p>
        <nav><ul>{NAV_LINKS}</ul></nav></header><div class="cookie-banner">{COOKIE_NOTICE}
        <button>Accept</button></div><main><article><h1>{{headline}}</h1>{{first}}
        <aside class="ad">Buy two umbrellas and get a third one free, today only.</aside>{{rest}}
        </article><section id="comments"><h2>2 comments</h2><article><p>{READER_COMMENT}</p></article>
        <article><p>Me too.</p></article><form><label>Name</label><input><textarea>Say it</textarea>
        </form></section></main><aside><h2>Most read</h2><ul>{NAV_LINKS}</ul></aside>
        <footer><p>{COPYRIGHT_NOTICE}</p></footer></body></html>""",
    "blog": f"""<body class="single has-sidebar"><div id="page" class="site"><a class="skip-link"
        href="#c">Skip to content</a><div id="masthead" class="site-header"><p class="site-title">
        <a href="/">A blog</a></p></div><div id="content" class="site-content"><div id="primary">
        <article class="post-7 post type-post"><header class="entry-header"><h1 class="entry-title">
        {{headline}}</h1></header><div class="entry-content">{{first}}{{rest}}
        <div class="sharedaddy sd-sharing"><h3>Share this:</h3><ul>{NAV_LINKS}</ul></div></div>
        <footer class="entry-footer">Posted in <a href="/n">Nature</a></footer></article>
        <div id="comments" class="comments-area"><ol class="comment-list"><li class="comment">
        <article class="comment-body"><b>Kim</b> says:<div class="comment-content"><p>{READER_COMMENT}</p>
        </div></article></ol></div></div><div id="secondary" class="widget-area"><h2>About me</h2>
        <p>{READER_COMMENT}</p></div></div><div id="colophon">{COPYRIGHT_NOTICE}</div></div>""",
    "named boxes": f"""<div id="top"><div class="logo">Example</div><div class="menu"><ul>{NAV_LINKS}
        </ul></div></div><div id="wrapper"><div class="sidebar"><p>{READER_COMMENT}</p></div>
        <div class="content"><h2>{{headline}}</h2>{{first}}<div class="advert">Cheap flights to
        anywhere, book now.</div>{{rest}}</div><div class="comments"><div class="comment"><p>
        {READER_COMMENT}</p></div></div></div><div class="footer">{COPYRIGHT_NOTICE}</div>""",
    "bare boxes": f"""<title>{{headline}}</title><div class="a1"><ul>{NAV_LINKS}</ul></div>
        <div class="b7"><div class="c2"><h1>{{headline}}</h1>{{first}}{{rest}}</div><div class="d9">
        <h3>Elsewhere</h3><ul>{NAV_LINKS}</ul></div><div class="e4"><h3>Comments</h3><div class="f">
        <a href="/u">kim</a><p>{READER_COMMENT}</p></div><div class="f"><a href="/v">sam</a><p>{READER_COMMENT}</p>
        </div></div></div><div class="g0">{COPYRIGHT_NOTICE}</div>""",
    "table": f"""<BODY><FORM method=post><TABLE><TR><TD colspan=2><A href=/>Home</A> | <A href=/a>
        Archive</A><TR><TD width=120><UL>{NAV_LINKS}</UL><TD><H1>{{headline}}</H1>{{first}}{{rest}}
        <TR><TD colspan=2><FONT size=1>{COPYRIGHT_NOTICE}</FONT></TABLE></FORM>""",
    "roles": f"""<div role="banner">Example docs</div><div role="navigation"><ul>{NAV_LINKS}</ul></div>
        <div role="main"><div class="breadcrumbs"><a href="/">Docs</a> &raquo; Rivers</div><section>
        <h1>{{headline}}</h1>{{first}}<section>{{rest}}</section></section></div>
        <div role="dialog">{COOKIE_NOTICE}</div><div role="contentinfo">{COPYRIGHT_NOTICE}</div>""",
    "flat": f"""<nav>{NAV_LINKS}</nav><h1>{{headline}}</h1>{{first}}{{rest}}<form action="/n"><p>Get our
        letter every week.</p><input type=email></form><footer>{COPYRIGHT_NOTICE}</footer>""",
    "all inside": f"""<main><article><nav class="crumbs">{NAV_LINKS}</nav><h1>{{headline}}</h1>{{first}}
        <div class="newsletter"><p>Sign up for our daily briefing.</p><form><input></form></div>
        {{rest}}<div class="related"><h3>Related</h3><ul>{NAV_LINKS}</ul></div><div class="comments">
        <p>{READER_COMMENT}</p></div></article></main>""",
    "plain": "<h1>{headline}</h1>{first}{rest}",
}


def make_articles() -> dict[str, list[tuple[str, list[str]]]]:
    """Return sample articles by kind, each as a list of (HTML element, visible text blocks)."""
    long_texts = [
        " ".join(generate_text(n, 40 + 30 * n).split()) + "." for n in range(5)
    ]
    paragraphs = [(f"<p>{text}</p>", [text]) for text in long_texts]
    rich_elements = [
        ('<p>See <a href="/r">the report</a>, <i>p</i>. 3.', ["See the report, p. 3."]),
        ("<h2>What comes next</h2>", ["What comes next"]),
        (
            "<ul><li>Less shipping<li>Higher prices</ul>",
            ["Less shipping", "Higher prices"],
        ),
        ("<blockquote><p>It is dry.</p></blockquote>", ["It is dry."]),
        ("<pre>level  =\n 1.2</pre>", ["level = 1.2"]),
        ("<p>Yes.</p>", ["Yes."]),
    ]
    short_elements = [
        ("<p>It has not rained since March.</p>", ["It has not rained since March."])
    ]
    return {
        "long": paragraphs,
        "rich": paragraphs[:2] + rich_elements,
        "short": short_elements,
    }


def hand_written_pages() -> dict[str, tuple[str, str]]:
    """Return the HTML and expected main text for every combination of article and template."""
    pages = {}
    for kind, elements in make_articles().items():
        first, *rest = (html for html, _ in elements)
        text = "\n\n".join(
            [HEADLINE, *(block for _, blocks in elements for block in blocks)]
        )
        for name, template in TEMPLATES.items():
            html = template.format(headline=HEADLINE, first=first, rest="".join(rest))
            pages[f"{kind} article, {name}"] = html, text
    return pages
