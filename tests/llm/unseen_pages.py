"""Hand-written page layouts held out from training and tuning. All text is synthetic.

Each page is paired with its expected main-content blocks. Do not tune the extractor on these
pages: they measure how well it generalizes to unseen layouts.
"""

from tests.llm.site_layouts import (
    LINK_LIST_ITEMS,
    NAV_LINKS,
    A,
    B,
    C,
    D,
    T,
    X,
    COMMENT_B,
    NEWSLETTER_PROMO,
)

UNSEEN_PAGES = {
    "public service": (
        f"""<div class="gov-cookie-banner"><h2>Cookies here</h2><p>{NEWSLETTER_PROMO}</p></div><header
        class="gov-header">{NAV_LINKS}</header><div class="gov-width-container"><div
        class="gov-breadcrumbs">{NAV_LINKS}</div><main class="gov-main-wrapper"><div class="two-thirds">
        <h1>{T}</h1><div class="govspeak"><p>{A}</p><h2 id="who-is-affected">Who is affected</h2>
        <ul><li>drivers</li><li>cyclists</li></ul><p>{B}</p></div></div><div class="one-third">
        <div class="related-navigation"><h2>Related content</h2><ul>{LINK_LIST_ITEMS}</ul></div></div></main>
        </div><footer>{NAV_LINKS}</footer>""",
        [T, A, "Who is affected", "drivers", "cyclists", B],
    ),
    "fields and regions": (
        f"""<body class="not-front one-sidebar sidebar-second node-type-story"><div id="page">
        <div class="region region-header">{NAV_LINKS}</div><h1 class="page-title">{T}</h1>
        <div class="node node-story node-promoted"><div class="field field-name-body">
        <div class="field-item even"><p>{A}</p><p>{D}</p></div></div><div id="comments"
        class="comment-wrapper"><div class="comment"><div class="field-item"><p>{COMMENT_B}</p></div></div>
        </div></div><div class="region region-sidebar-second"><p>{NEWSLETTER_PROMO}</p></div></div>""",
        [T, A, D],
    ),
    "static site": (
        f"""<header class="site-header"><div class="wrapper"><a class="site-title">Tide tables</a>
        </div></header><main class="page-content"><div class="wrapper"><article class="post
        h-entry"><header class="post-header"><h1 class="post-title p-name">{T}</h1></header>
        <div class="post-content e-content"><p>{A}</p><div class="language-sh"><pre
        class="highlight"><code><span class="nb">cd </span>tides <span class="c"># go</span></code>
        </pre></div><p>{B}</p></div><div id="remark42"></div></article></div></main>
        <footer class="site-footer"><p>{NEWSLETTER_PROMO}</p></footer>""",
        [T, A, "cd tides # go", B],
    ),
    "interview": (
        f"""<nav>{NAV_LINKS}</nav><article><h1>Five questions for the harbour master</h1>
        <div class="qa"><p class="q">Why now?</p><p class="a">{A}</p></div><div class="qa">
        <p class="q">And meanwhile?</p><p class="a">{B}</p></div></article>
        <div class="reader-voices"><p>{X}</p><p>{COMMENT_B}</p></div>""",
        ["Five questions for the harbour master", "Why now?", A, "And meanwhile?", B],
    ),
    "press release": (
        f"""<div id="hdr"><ul>{LINK_LIST_ITEMS}</ul></div><div id="bd"><div class="release"><h1>{T}</h1>
        <h2>{C}</h2><p><b>NORTHPORT</b> - {A}</p><p>{B}</p><p>{D}</p></div></div>
        <div id="ft">&copy; 2019 Port Authority. All rights reserved.</div>""",
        [T, C, f"NORTHPORT - {A}", B, D],
    ),
    "japanese": (
        f"""<header><h1>港新聞</h1></header><nav>{NAV_LINKS}</nav><article><h1>橋を一年間閉鎖</h1>
        <p>港湾局は月曜日、橋を三月から閉鎖すると発表した。</p><p>フェリーは十分おきに運航する。</p>
        </article><div class="comment-area"><p>困ります。</p></div><footer>港新聞社</footer>""",
        [
            "橋を一年間閉鎖",
            "港湾局は月曜日、橋を三月から閉鎖すると発表した。",
            "フェリーは十分おきに運航する。",
        ],
    ),
    "title above the article": (
        f"""<div class="topnav">{NAV_LINKS}</div><div class="hero"><h1>{T}</h1></div><div class="wrap">
        <article><p>{A}</p><p>{B}</p></article><div class="author-box"><h4>About the author</h4>
        <p>Kim has covered the port since 2009.</p></div></div>""",
        [T, A, B],
    ),
    "body split by adverts": (
        f"""<nav>{NAV_LINKS}</nav><div class="story"><h1>{T}</h1><div class="story-chunk"><p>{A}</p>
        <p>{B}</p></div><div class="ad-container"><span>Story continues below</span></div>
        <div class="story-chunk"><p>{C}</p><p>{D}</p></div></div><div class="most-read"><ol>{LINK_LIST_ITEMS}
        </ol></div>""",
        [T, A, B, C, D],
    ),
    "long sidebar first": (
        f"""<div id="sidebar"><h2>Welcome</h2><p>{NEWSLETTER_PROMO} {X} {COMMENT_B}</p><p>{COMMENT_B} {NEWSLETTER_PROMO}</p></div>
        <div id="main"><h1>{T}</h1><p>{A}</p></div><div id="footer">{NAV_LINKS}</div>""",
        [T, A],
    ),
    "roles only": (
        f"""<div role="banner">Coast Daily</div><div role="navigation">{NAV_LINKS}</div>
        <div role="main"><h1>{T}</h1><div>{A}</div><div>{B}</div><div role="complementary">{NEWSLETTER_PROMO}</div>
        </div><div role="dialog"><p>{X}</p></div><div role="contentinfo">Since 1902</div>""",
        [T, A, B],
    ),
    "live report": (
        f"""<header>{NAV_LINKS}</header><main><article><h1>{T}</h1><section class="update">
        <h3>09:10</h3><p>{A}</p></section><section class="update"><h3>09:45</h3><p>{C}</p></section>
        <section class="update"><h3>11:00</h3><p>{B}</p></section></article></main>""",
        [T, "09:10", A, "09:45", C, "11:00", B],
    ),
    "module styles": (
        f"""<div class="Layout_root__a1"><div class="NavBar_bar__x9">{NAV_LINKS}</div>
        <div class="Post_wrapper__77"><h1 class="Post_title__k">{T}</h1><div class="RichText_t__2">
        <p>{A}</p><p>{D}</p></div><div class="ShareButtons_row__c">Share {NAV_LINKS}</div>
        <div class="CommentList_list__p"><div><p>{X}</p></div></div></div></div>""",
        [T, A, D],
    ),
    "changelog": (
        f"""<nav class="docs-sidebar"><ul>{LINK_LIST_ITEMS}</ul></nav><main><h1>Changes</h1><h2>2.1</h2><ul>
        <li>Night ferries added.</li><li>Fixed the search for stops.</li></ul><h2>2.0</h2><ul>
        <li>New timetable.</li></ul><nav class="prev-next">{NAV_LINKS}</nav></main>""",
        [
            "Changes",
            "2.1",
            "Night ferries added.",
            "Fixed the search for stops.",
            "2.0",
            "New timetable.",
        ],
    ),
    "paywall": (
        f"""<header>{NAV_LINKS}</header><article class="article premium"><h1>{T}</h1>
        <div class="article-body"><p>{A}</p><p>{C}</p></div><div class="paywall-prompt">
        <h2>Keep reading</h2><p>{NEWSLETTER_PROMO}</p><a>Subscribe now</a></div></article>""",
        [T, A, C],
    ),
    "nested replies": (
        f"""<div class="menu">{NAV_LINKS}</div><article><h1>{T}</h1><p>{A}</p></article><div>
        <h3>What readers say</h3><ul><li><p>{X}</p><ul><li><p>{COMMENT_B}</p><ul><li><p>{X} {COMMENT_B}</p></li>
        </ul></li></ul></li></ul></div>""",
        [T, A],
    ),
    "photo story": (
        f"""<nav>{NAV_LINKS}</nav><article><h1>The bridge in pictures</h1><figure><img><figcaption>{C}
        </figcaption></figure><figure><img><figcaption>{D}</figcaption></figure></article>
        <footer>{NEWSLETTER_PROMO}</footer>""",
        ["The bridge in pictures", C, D],
    ),
    "french names": (
        f"""<div id="entete">{NAV_LINKS}</div><div id="contenu"><h1 class="titre">{T}</h1>
        <div class="chapo"><p>{C}</p></div><div class="texte"><p>{A}</p><p>{B}</p><p>{D}</p></div>
        </div><div id="colonne"><h3>Rubriques</h3><ul>{LINK_LIST_ITEMS}</ul></div><div id="pied">{NAV_LINKS}
        </div>""",
        [T, C, A, B, D],
    ),
    "custom elements": (
        f"""<site-nav class="nav">{NAV_LINKS}</site-nav><amp-sidebar id="sidebar"><ul>{LINK_LIST_ITEMS}</ul>
        </amp-sidebar><article><h1>{T}</h1><p>{A}</p><amp-ad type="x"></amp-ad><p>{B}</p></article>
        <amp-consent id="consent"><div>{NEWSLETTER_PROMO}</div></amp-consent>""",
        [T, A, B],
    ),
    "old markup": (
        f"""<body bgcolor="white"><center><font size="2">{NAV_LINKS}</font></center><h2>{T}</h2>
        <font face="Arial"><p>{A}<p>{B}<p>{D}</font><center><a href="/">Home</a></center></body>""",
        [T, A, B, D],
    ),
    "no article at all": (
        f"""<header><h1>Coast Daily</h1></header><nav>{NAV_LINKS}</nav><div class="login-box"><form>
        <label>Name</label><input></form></div><div class="cookie-notice">{NEWSLETTER_PROMO}</div>
        <footer>{NAV_LINKS}</footer>""",
        [""],
    ),
}
