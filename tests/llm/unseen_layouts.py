"""Hand-written pages that mimic common site layouts, used to evaluate the extractor and held out from tuning.

All text is synthetic. The main content of each page is the title and paragraphs A, B and C.
"""

_PARTS = {
    "T": "Harbour bridge reopens after repairs",
    "A": "The old harbour bridge reopened on Monday, eleven months after inspectors found cracks in two of its piers.",
    "B": "Engineers replaced the bearings and most of the deck. The work cost slightly less than the council had set "
    "aside, and the ferry that stood in for the bridge will run until the end of the month.",
    "C": "Heavy lorries must still take the ring road until a final load test in spring.",
    "MENU": "<ul><li><a href=/>Home</a><li><a href=/n>News</a><li><a href=/s>Sport</a><li><a href=/c>Contact</a></ul>",
    "MORE": "<ul><li><a href=/1>Ferry fares to rise next year</a><li><a href=/2>Ring road closed at night</a></ul>",
    "REPLY": "About time too. I have been driving round by the ring road for a year and it adds half an hour each way.",
    "SMALL": "All rights reserved. No part of this site may be reproduced without permission.",
    "BUY": "Winter tyres at half price, this week only.",
}

MAIN_TEXT = "{T} {A} {B} {C}".format(**_PARTS)

_LAYOUTS = {
    "blog": """<div id=page class="hfeed site"><header id=masthead class=site-header><p class=site-title>Gazette</p>
        <nav>{MENU}</nav></header><div id=primary class=content-area><main><article class="post-7 post type-post
        category-transport tag-rail hentry"><header class=entry-header><h1 class=entry-title>{T}</h1></header>
        <div class=entry-content><p>{A}<p>{B}<p>{C}</div><footer class=entry-footer>Posted in <a href=/t>Transport</a>
        </footer></article><div id=comments class=comments-area><h2>One thought</h2><ol><li><p>{REPLY}</ol></div></main>
        </div><div id=secondary class=widget-area>{MORE}</div><footer id=colophon>{SMALL}</footer></div>""",
    "grid": """<div class="navbar navbar-dark">{MENU}</div><div class=container><div class=row><div class=col-md-8>
        <h1>{T}</h1><p class=lead>{A}<p>{B}<p>{C}</div><div class=col-md-4><div class=card><h5>Latest</h5>{MORE}</div>
        </div></div></div><div class="footer py-4">{SMALL}</div>""",
    "manual": """<div class=wy-grid-for-nav><nav class=wy-nav-side>{MENU}</nav><section class=wy-nav-content-wrap>
        <div class=wy-nav-content><div role=main class=document><section id=bridge><h1>{T}</h1><p>{A}
        <section id=search-for-cracks><p>{B}</section><section id=share-of-traffic><p>{C}</section></section></div>
        <footer>{SMALL}</footer></div></section></div>""",
    "encyclopedia": """<div id=mw-head>{MENU}</div><div id=content class=mw-body><h1 id=firstHeading>{T}</h1>
        <div id=bodyContent><div class=mw-parser-output><p>{A}</p><div id=toc class=toc>{MORE}</div><p>{B}<p>{C}</div>
        </div></div><div id=mw-panel>{MENU}</div><div id=footer>{SMALL}</div>""",
    "newspaper": """<div class=consent-overlay><p>We use cookies.<button>Accept</button></div><header>{MENU}</header>
        <main><article><div class=article__header><h1>{T}</h1><p class=article__standfirst>{A}</div>
        <div class=article__share>{MENU}</div><div class=article__body><p>{B}</p><div class="ad-slot ad-slot--inline">
        {BUY}</div><p>{C}</div></article><section class=onward><h2>More stories</h2>{MORE}</section></main>""",
    "utility classes": """<div class="flex flex-col"><header class="p-4 shadow">{MENU}</header>
        <div class="mx-auto max-w-2xl"><h1 class="text-3xl">{T}</h1><div class="mt-4 space-y-4"><p>{A}<p>{B}<p>{C}</div>
        </div><footer class="text-sm">{SMALL}</footer></div>""",
    "generated classes": """<div id=root><div class=css-1x2><div class=css-9a>{MENU}</div><article class=css-k3>
        <h1 class=css-t1>{T}</h1><div class=css-b7><p>{A}</div><div class=css-b7><p>{B}</div><aside class=css-q>{BUY}
        </aside><div class=css-b7><p>{C}</div></article><div class=css-f0>{MORE}</div></div></div>""",
    "table": """<table width=100%><tr><td colspan=2><a href=/>Gazette</a></td></tr><tr><td width=150>{MENU}</td>
        <td><h2>{T}</h2>{A}<br><br>{B}<br><br>{C}</td></tr>
        <tr><td colspan=2><small>{SMALL}</small></td></tr></table>""",
    "form around the page": """<form method=post id=aspnetForm><div id=ctl00_Header>{MENU}</div><div id=ctl00_Main>
        <h1>{T}</h1><span id=lblBody><p>{A}</p><p>{B}</p><p>{C}</p></span></div><div id=ctl00_Footer>{SMALL}</div>""",
    "newsletter": """<div class=topbar>{MENU}</div><article class="newsletter-post post"><div class=post-header>
        <h1>{T}</h1><h3 class=subtitle>{A}</h3></div><div class=body><p>{B}</p><div class=subscription-widget>
        <p>Get every issue by mail.</p><input><button>Subscribe</button></div><p>{C}</div></article>
        <div class=comments-section><p>{REPLY}</div>""",
    "teasers after the story": """<nav>{MENU}</nav><main><article><h1>{T}</h1><p>{A}<p>{B}<p>{C}</article><section>
        <article><h3><a href=/1>Ferry fares to rise</a></h3><p>{BUY}</article><article><h3><a href=/2>Ring road</a></h3>
        <p>{REPLY}</article></section></main>""",
    "title in a hero": """<nav>{MENU}</nav><section class=hero><h1>{T}</h1></section><section class=copy><p>{A}<p>{B}
        <p>{C}</section><section class=signup><p>{BUY}</section><footer>{SMALL}</footer>""",
    "hosted blog": """<div class=header-outer><h1>Gazette</h1></div><div class=main-outer><div class=post-outer>
        <h3 class=post-title>{T}</h3><div class=post-body>{A}<br>{B}<br>{C}</div><div class=post-footer>Posted at noon
        </div><div class=comments><p>{REPLY}</div></div></div><div class=sidebar>{MORE}</div>""",
    "unnamed replies": """<div>{MENU}</div><article><h1>{T}</h1><p>{A}<p>{B}<p>{C}</article><div><h3>Replies</h3>
        <div><b>reader1</b><p>{REPLY}</div><div><b>reader2</b><p>{REPLY}</div></div>""",
    "sponsored line": """<header><h1>Gazette</h1>{MENU}</header><div id=story class="no-ads share-enabled"><h2>{T}</h2>
        <p>{A} <a class=sponsored href=/x>{BUY}</a></p><blockquote>{B}</blockquote><p>{C}</div>""",
    "magazine": """<body class="single right-sidebar"><div class=top-menu>{MENU}</div><div class="content-sidebar-wrap">
        <div class=content><h1>{T}</h1><div class="entry-content ads-enabled"><p>{A}<p>{B}<p>{C}</div></div>
        <div class="sidebar sidebar-primary">{MORE}<p>{BUY}</div></div><div class=site-footer>{SMALL}</div>""",
    "metered": """<header>{MENU}</header><main><h1>{T}</h1><div class="story-text paywall-content"><p>{A}<p>{B}<p>{C}
        </div><div class=newsletter-box><p>{BUY}</div></main><footer>{SMALL}</footer>""",
    "sliding menu": """<div class=off-canvas-menu>{MENU}</div><div class="menu-push-wrapper"><div class=inner>
        <h2>{T}</h2><p>{A}<p>{B}<p>{C}</div><div class=footer>{SMALL}</div></div>""",
    "sticky footer": """<div class=sticky-footer-page><div class=nav>{MENU}</div><div class=text><h1>{T}</h1><p>{A}
        <p>{B}<p>{C}</div></div><div class=footer>{SMALL}</div>""",
    "open dialog": """<body class=modal-open><div class=modal><p>We use cookies.<button>Accept</button></div>
        <nav>{MENU}</nav><div class=page><h1>{T}</h1><p>{A}<p>{B}<p>{C}</div><footer>{SMALL}</footer>""",
    "commentable": """<div id=nav>{MENU}</div><h1>{T}</h1><div class="text commentable"><p>{A}<p>{B}<p>{C}</div>
        <div class=comment-list><p>{REPLY}</div><div id=footer>{SMALL}</div>""",
    "agency": """<a class=skip-link href=#main>Skip to content</a><header role=banner>{MENU}</header>
        <div class=breadcrumbs>{MENU}</div><main id=main><div class=grid-row><div class=two-thirds><h1>{T}</h1><p>{A}
        <div class=speak><p>{B}<p>{C}</div></div><div class=one-third><h2>Related</h2>{MORE}</div></div></main>
        <div class=feedback><p>Is this page useful?<button>Yes</button></div><footer>{SMALL}</footer>""",
    "shop blog": """<div class=announcement-bar>{BUY}</div><header>{MENU}</header><main><article class=article-template>
        <header><h1>{T}</h1></header><div class=article-template__social-sharing><button>Share</button></div>
        <div class="article-template__content rte"><p>{A}<p>{B}<p>{C}</div></article></main><footer>{SMALL}</footer>""",
    "handbook": """<div class=book><div class=book-summary>{MENU}</div><div class=book-body><div class=page-inner>
        <div class=search-noresults><section class=markdown-section><h1>{T}</h1><p>{A}<p>{B}<p>{C}</section></div></div>
        </div></div>""",
    "selectable text": """<nav>{MENU}</nav><article><h1>{T}</h1><div class="body js-share-selection"><p>{A}<p>{B}
        <p>{C}</div><div class=share-bar>{MENU}</div></article>
        <section class=responses><p>{REPLY}<p>{REPLY}</section>""",
    "three columns": """<div id=head>{MENU}</div><div id=left>{MORE}</div><div id=middle><h2>{T}</h2><p>{A}<p>{B}<p>{C}
        </div><div id=right><div class=ad>{BUY}</div></div><div id=foot>{SMALL}</div>""",
    "long thread": """<header>{MENU}</header><div class=post><h1>{T}</h1><p>{A}<p>{B}<p>{C}</div>
        <div class=reader-comments><p>{REPLY}<p>{REPLY}<p>{REPLY}<p>{REPLY}<p>{REPLY}<p>{REPLY}<p>{REPLY}</div>""",
}

PAGES = {name: layout.format(**_PARTS) for name, layout in _LAYOUTS.items()}
