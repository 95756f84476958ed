"""Hand-written HTML layouts with their expected main-content blocks. All text is synthetic.

The extractor is not trained on these, but they informed additions to its synthetic layouts.
"""

T = "Harbour bridge to close for a year of repairs"
A = (
    "The harbour bridge will close to all traffic in March, the port authority said on Monday, "
    "after inspectors found rust in four of its twelve main cables."
)
B = (
    "Ferries will run every ten minutes while the work lasts. Cyclists may take their bicycles on "
    "board free of charge, and a shuttle bus will link the landing stage with the station."
)
C = "Shop owners on the north bank fear that they will lose a third of their customers."
D = (
    "The bridge was opened in 1931 and last overhauled forty years ago. Engineers expect the new "
    "cables to last for another century, provided that they are painted every decade."
)
X = "I have crossed that bridge every day for twenty years and never once saw anyone paint it."
COMMENT_B = "Typical. They knew about this ages ago and did nothing, and now we all queue for a boat."
NEWSLETTER_PROMO = (
    "Our weekly letter brings the best stories from the coast straight to your inbox."
)
NAV_LINKS = '<a href="/a">Local</a> <a href="/b">Business</a> <a href="/c">Weather</a>'
LINK_LIST_ITEMS = '<li><a href="/a">Tolls to rise in spring</a></li><li><a href="/b">New ferry named</a></li>'

SITE_LAYOUTS = {
    "blog theme": (
        f"""<body class="post-template-default postid-71 right-sidebar">
        <div id="page" class="hfeed">
        <header id="masthead" class="site-header"><p class="site-title"><a>Coast Notes</a></p>
        <p class="site-description">Words from the water</p></header><div id="primary"><main>
        <article class="post-71 post type-post category-social tag-newsletter"><header
        class="entry-header"><h1 class="entry-title">{T}</h1></header><div class="entry-content">
        <p>{A}</p><p>{B}</p><div class="sharedaddy sd-sharing-enabled"><h3>Share this:</h3>
        <ul>{LINK_LIST_ITEMS}</ul></div></div></article><div id="comments" class="comments-area">
        <h2>2 thoughts on this</h2><ol class="comment-list"><li><article class="comment-body">
        <footer>Kim says:</footer><div class="comment-content"><p>{X}</p></div></article></li>
        </ol></div></main></div><div id="secondary" class="widget-area"><p>{NEWSLETTER_PROMO}</p></div></div>""",
        [T, A, B],
    ),
    "grid framework": (
        f"""<div class="navbar navbar-expand-lg">{NAV_LINKS}</div><div class="container mt-4">
        <div class="row"><div class="col-md-8"><h1 class="display-5">{T}</h1><p class="lead">{C}</p>
        <p>{A}</p><p>{B}</p><div class="card my-4"><h5 class="card-header">Leave a Comment:</h5>
        <div class="card-body"><form><textarea></textarea></form></div></div></div>
        <div class="col-md-4"><div class="card"><h5>About</h5><p>{NEWSLETTER_PROMO}</p></div></div></div></div>
        <div class="py-5 bg-dark"><p class="text-center text-white">Copyright 2021</p></div>""",
        [T, C, A, B],
    ),
    "utility classes": (
        f"""<div class="flex min-h-screen flex-col"><div class="sticky top-0 z-50">{NAV_LINKS}</div>
        <main class="mx-auto max-w-2xl px-4"><h1 class="text-3xl font-bold">{T}</h1>
        <div class="prose dark:prose-invert"><p>{A}</p><h2>What it means</h2><p>{B}</p><p>{D}</p>
        </div></main><div class="border-t py-8 text-sm">Made by the sea. {NAV_LINKS}</div></div>""",
        [T, A, "What it means", B, D],
    ),
    "generated class names": (
        f"""<div id="__next"><div class="css-1x8k2"><div class="css-9qz">{NAV_LINKS}</div></div>
        <div class="css-77a"><article class="css-kq1"><div class="css-0"><h1>{T}</h1></div>
        <div class="css-p3"><p>{A}</p></div><div class="css-p3"><p>{B}</p></div>
        <div class="AdSlot_root__3fK"><p>Boots half price</p></div><div class="css-p3"><p>{C}</p>
        </div></article><div class="css-z4"><div class="css-c"><b>Kim</b><p>{X}</p></div>
        <div class="css-c"><b>Lee</b><p>{COMMENT_B}</p></div></div></div></div>""",
        [T, A, B, C],
    ),
    "manual": (
        f"""<div class="related" role="navigation"><ul>{LINK_LIST_ITEMS}</ul></div><div class="document">
        <div class="bodywrapper"><div class="body" role="main"><section id="cookies">
        <h1>Cookies</h1>
        <p>{A}</p><section id="login-forms"><h2>Login forms</h2><p>{B}</p><div class="highlight">
        <pre><span class="k">import</span> <span class="nn">jar</span></pre></div>
        <div class="admonition note"><p class="admonition-title">Note</p><p>{C}</p></div></section>
        </section></div></div><div class="sphinxsidebar"><h3>Contents</h3><ul>{LINK_LIST_ITEMS}</ul></div>
        </div><div class="footer">Built last Tuesday.</div>""",
        ["Cookies", A, "Login forms", B, "import jar", "Note", C],
    ),
    "layout table": (
        f"""<table width="100%"><tr><td colspan="2"><a href="/">The Harbour Page</a></td></tr><tr>
        <td width="150">{NAV_LINKS}</td><td><h1>{T}</h1><p>{A}</p><p>{B}</p><p>{D}</p></td></tr>
        <tr><td colspan="2"><a href="/mail">Write to the webmaster</a></td></tr></table>""",
        [T, A, B, D],
    ),
    "news site": (
        f"""<div class="o-cookie-message">This site stores small files on your device.</div>
        <header class="o-header"><nav>{NAV_LINKS}</nav></header><main id="site-content">
        <div class="topper"><h1 class="topper__headline">{T}</h1><div class="topper__standfirst">{C}
        </div></div><div class="article__content-body"><p>{A}</p><figure><img src="b.jpg">
        <figcaption>The bridge at dawn</figcaption></figure><p>{B}</p>
        <aside class="n-content-recommended"><ul>{LINK_LIST_ITEMS}</ul></aside><p>{D}</p></div>
        <div class="article__comments"><p>{COMMENT_B}</p></div></main><footer>{NAV_LINKS}</footer>""",
        [T, C, A, "The bridge at dawn", B, D],
    ),
    "recipe": (
        f"""<nav>{NAV_LINKS}</nav><article class="recipe recipe--side-dish"><h1>Harbour cookies</h1>
        <p>{C}</p><div class="recipe-ingredients"><h2>Ingredients</h2><ul><li>2 eggs</li>
        <li>200 g flour</li></ul></div><div class="recipe-steps"><h2>Method</h2><ol><li>Mix well.
        </li><li>Bake for ten minutes.</li></ol></div></article><section class="reviews">
        <h2>Reviews</h2><div class="review"><p>{X}</p></div></section>""",
        [
            "Harbour cookies",
            C,
            "Ingredients",
            "2 eggs",
            "200 g flour",
            "Method",
            "Mix well.",
            "Bake for ten minutes.",
        ],
    ),
    "long thread under a short post": (
        f"""<div id="header">{NAV_LINKS}</div><div id="content"><div class="post"><h2>{T}</h2>
        <p>{A}</p></div><div id="comments"><h3>14 Responses</h3>"""
        + f'<div class="comment"><cite>Kim</cite><p>{X} {COMMENT_B} {X}</p></div>' * 14
        + '</div></div><div id="footer">Hosted at home</div>',
        [T, A],
    ),
    "encyclopedia": (
        f"""<div id="mw-head">{NAV_LINKS}</div><div id="content" class="mw-body"><h1 id="firstHeading">
        Harbour Bridge</h1><div id="bodyContent"><div class="mw-parser-output"><p>The <b>bridge</b>
        spans the <a>harbour</a> of <a>Northport</a>. {D}</p><h2><span class="mw-headline"
        id="Social_impact">Social impact</span></h2><p>{C}</p><p>{B}</p></div></div></div>
        <div id="mw-panel"><ul>{LINK_LIST_ITEMS}</ul></div><div id="footer">Last edited in May.</div>""",
        [
            "Harbour Bridge",
            f"The bridge spans the harbour of Northport. {D}",
            "Social impact",
            C,
            B,
        ],
    ),
    "german names": (
        f"""<div class="kopf">{NAV_LINKS}</div><div class="inhalt"><div class="beitrag"><h1>{T}</h1>
        <p>{A}</p><p>{B}</p></div><div class="leserbriefe"><h3>2 Kommentare</h3><div class="brief">
        <b>Kim</b><p>{X}</p></div><div class="brief"><b>Lee</b><p>{COMMENT_B}</p></div></div></div>
        <div class="fuss"><a>Impressum</a> <a>Datenschutz</a></div>""",
        [T, A, B],
    ),
    "teasers as articles": (
        f"""<header><h1><a href="/">Coast Daily</a></h1></header><main><article><h2>{T}</h2>
        <p>{A}</p><p>{B}</p><p>{D}</p></article><section><h2>More stories</h2><article><h3>
        <a>Tolls to rise</a></h3><p>{NEWSLETTER_PROMO}</p></article><article><h3><a>New ferry named</a></h3>
        <p>{X}</p></article></section></main>""",
        [T, A, B, D],
    ),
    "comments nested in the article": (
        f"""<article><header><h1>{T}</h1></header><p>{A}</p><p>{B}</p><section><h2>Comments</h2>
        <article><footer>Kim</footer><p>{X}</p></article><article><footer>Lee</footer><p>{COMMENT_B}</p>
        </article></section></article>""",
        [T, A, B],
    ),
    "whole page in a form": (
        f"""<form id="aspnetForm"><div id="ctl00_TopMenu">{NAV_LINKS}</div><div id="ctl00_MainContent">
        <h1>{T}</h1><span id="ctl00_lblBody"><p>{A}</p><p>{D}</p></span></div>
        <div id="ctl00_Footer">Port Authority, Quay Street 1</div></form>""",
        [T, A, D],
    ),
    "line breaks for paragraphs": (
        f"""<div class="tabs-outer">{NAV_LINKS}</div><div class="widget Blog" id="Blog1">
        <div class="post hentry"><h3 class="post-title">{T}</h3><div class="post-body">{A}<br><br>
        {B}</div><div class="post-footer">Posted by <a>Kim</a></div></div><div class="comments">
        <h4>1 comment:</h4><p>{X}</p></div></div><div class="widget Profile"><p>{NEWSLETTER_PROMO}</p></div>""",
        [T, f"{A} {B}"],
    ),
    "paper": (
        f"""<nav>{NAV_LINKS}</nav><article><h1>{T}</h1><section id="abstract"><h2>Abstract</h2>
        <p>{A}</p>
        </section><section id="sec2"><h2>2 Results</h2><table class="data"><tr><th>Cable</th>
        <th>Rust</th></tr><tr><td>North</td><td>12%</td></tr></table></section>
        <section id="discussion"><h2>3 Discussion</h2><p>{D}</p><p>{B}</p></section></article>""",
        [
            T,
            "Abstract",
            A,
            "2 Results",
            "Cable",
            "Rust",
            "North",
            "12%",
            "3 Discussion",
            D,
            B,
        ],
    ),
    "newsletter platform": (
        f"""<div class="main-menu">{NAV_LINKS}</div><div class="single-post-container"><article
        class="typography newsletter-post post"><div class="post-header"><h1>{T}</h1>
        <h3 class="subtitle">{C}</h3></div><div class="available-content"><div class="body markup">
        <p>{A}</p><div class="subscription-widget-wrap"><p>{NEWSLETTER_PROMO}</p></div><p>{B}</p></div></div>
        </article><div class="single-post-section"><h4>Discussion about this post</h4><p>{COMMENT_B}</p>
        </div></div>""",
        [T, C, A, B],
    ),
    "questions and answers": (
        f"""<div class="breadcrumbs">{NAV_LINKS}</div><main><h1>Ferry questions</h1><dl>
        <dt>How often do ferries run?</dt><dd>{B}</dd><dt>Why is the bridge shut?</dt><dd>{A}</dd>
        </dl><details><summary>How old is it?</summary><p>{D}</p></details></main>
        <div class="feedback">Was this page helpful?</div>""",
        [
            "Ferry questions",
            "How often do ferries run?",
            B,
            "Why is the bridge shut?",
            A,
            "How old is it?",
            D,
        ],
    ),
    "bare page": (
        f"""<body><p>{NAV_LINKS}</p><hr><h1>{T}</h1><p>{A}</p><blockquote>{C}</blockquote><p>{D}</p>
        <hr><p><a href="/">Back to the index</a></p></body>""",
        [T, A, C, D],
    ),
    "list of places": (
        f"""<div class="top-bar">{NAV_LINKS}</div><article><h1>Three walks by the water</h1><p>{C}</p>
        <div class="slide"><h2>1. The quay</h2><p>{A}</p></div><div class="dfp-ad">Advertisement
        </div><div class="slide"><h2>2. The pier</h2><p>{B}</p></div><div class="slide">
        <h2>3. The dunes</h2><p>{D}</p></div></article><div id="taboola-below"><p>{NEWSLETTER_PROMO}</p></div>""",
        [
            "Three walks by the water",
            C,
            "1. The quay",
            A,
            "2. The pier",
            B,
            "3. The dunes",
            D,
        ],
    ),
}

# In-article HTML fragments and their expected blocks. Boilerplate to remove maps to an empty list.
ARTICLE_PARTS = {
    f"<h2>Sources</h2><ol>{LINK_LIST_ITEMS}</ol>": [
        "Sources",
        "Tolls to rise in spring",
        "New ferry named",
    ],
    f'<div class="callout warning"><p>{C}</p></div>': [C],
    f'<div class="footnotes"><ol><li id="fn1"><p>{C}</p></li></ol></div>': [C],
    f'<section id="social-media"><h2>Social media</h2><p>{D}</p></section>': [
        "Social media",
        D,
    ],
    f'<section id="navigation"><h2>Navigation</h2><p>{D}</p></section>': [
        "Navigation",
        D,
    ],
    f'<div id="search-and-rescue"><h2>Search and rescue</h2><p>{D}</p></div>': [
        "Search and rescue",
        D,
    ],
    f"<h2>Comments from the mayor</h2><p>{D}</p>": ["Comments from the mayor", D],
    "<p>Grey water,</p><p>grey sky,</p><p>one gull.</p>": [
        "Grey water,",
        "grey sky,",
        "one gull.",
    ],
    '<p>See <a class="related-link" href="/r">the report</a> for more.</p>': [
        "See the report for more."
    ],
    '<table class="share-prices"><tr><td>Ferries Ltd<td>41</tr></table>': [
        "Ferries Ltd",
        "41",
    ],
    "<ul><li>North<ul><li>Quay</li><li>Pier</li></ul></li></ul>": [
        "North",
        "Quay",
        "Pier",
    ],
    f"<blockquote><p>{X}</p><cite>A resident</cite></blockquote>": [X, "A resident"],
    '<ins class="adsbygoogle">Advertisement</ins>': [],
    f'<div id="div-gpt-ad-1234">{NEWSLETTER_PROMO}</div>': [],
    f'<div class="newsletter-signup"><h3>Stay in touch</h3><p>{NEWSLETTER_PROMO}</p></div>': [],
    f'<p class="advert">{NEWSLETTER_PROMO}</p>': [],
    f'<div class="banner">{NEWSLETTER_PROMO}</div>': [],
    f'<div class="cookie-banner"><p>{NEWSLETTER_PROMO}</p></div>': [],
    f"<aside><h2>Background</h2><p>{X} {COMMENT_B}</p></aside>": [],
    f'<ul class="social-links">{LINK_LIST_ITEMS}</ul>': [],
    f'<section class="related"><h2>Related stories</h2><ul>{LINK_LIST_ITEMS}</ul></section>': [],
    f'<div class="sidebar"><h3>About us</h3><p>{NEWSLETTER_PROMO}</p></div>': [],
    f"<form><p>{NEWSLETTER_PROMO}</p><label>Mail</label><input></form>": [],
}
