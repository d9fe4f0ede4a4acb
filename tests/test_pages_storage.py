"""Page extraction on hand-made pages, CSV and Parquet round trips, and the trust runs' storage laws."""

import datetime as dt
import gc

import pandas as pd

from lares.functions import dom
from lares.operators import pages as P

# A made-up detail page: unclosed tags, entities, a script holding '</p>',
# an old price in the last price class, a bare text cell and an absent feature.
DETAIL = (
    "<html><head><script>var t='</p>';</script></head><body><nav><ul><li><a href='/'>Início<li>x</ul></nav>"
    "<div class=\"ad\">Anúncio &nbsp;|</div><h1>Apto</h1>"
    "<div class=\"cab-endereco grid-9\"><b>Rua das Flores</b> • Itaim Bibi, São Paulo/SP</div>"
    "<p class=\"preco-c valor\">R$ 900.000</p><p class=\"preco-b valor\">R$ 850.000</p>"
    "<div class=\"grade-carac\"><div>72 m²</div>bare<div><p>Portaria</p><p>24h</p></div>"
    "<div><svg class=\"MK41 off\"></svg>Mobiliado</div><div>A &amp; B</div></div>"
    "<p>Descrição<p>Código</body></html>"
)

SEARCH = (
    "<html><body><a class=\"card-acao area-card\"><div>sem link</div></a>"
    "<a class=\"card-acao area-card\" href=\"/imovel/1\">a</a><a class=\"card-acao area-card extra\" href=\"/x\">b</a>"
    "<a class=\"card-acao area-card\" href=\"/imovel/1\">a</a>"
    "<div><a class=\"pg-link\">9</a><a class=\"pg-link pg-total\"> 3 </a></div></body></html>"
)


def test_dom_reader():
    f = dom.detail_fields(DETAIL, "cab-endereco grid-9", ["tx-preco tx-h3 destaque", "preco-b valor", "preco-c valor"], "grade-carac")
    assert f["header"] == "Rua das Flores • Itaim Bibi, São Paulo/SP"
    assert f["prices"] == [None, "R$ 850.000", "R$ 900.000"]
    assert [c["text"] for c in f["cells"]] == ["72 m²", "bare", "Portaria24h", "Mobiliado", "A & B"]
    assert [c["absent"] for c in f["cells"]] == [False, False, False, True, False]
    s = dom.search_fields(SEARCH, "card-acao area-card", "pg-link pg-total")
    assert s["hrefs"] == [None, "/imovel/1", "/imovel/1"]
    assert s["pager"] == " 3 "


def test_page_trees_are_freed_at_once():
    trees = lambda: sum(isinstance(x, dom.Node) for x in gc.get_objects())
    gc.collect()
    gc.disable()
    try:
        before = trees()
        dom.detail_fields("<div class='h'><p>a</p></div>" * 9, "h", ["p"], "g")
        dom.search_fields("<a class='c' href='/1'>x</a>" * 9, "c", "p")
        assert trees() == before
    finally:
        gc.enable()


# Made up for the test: markup that is ordinary, unusual or broken, each on its own and between wanted elements.
MARKUP = [
    "", "text &amp; more", "<br>", "<br/>", "<li>a<li>b", "</x>", "<!-- note -->", "<!-- a -- b -->", "<!-->", "<!DOCTYPE html>",
    "<?pi?>", "72 < 80", "<P CLASS='b' id=x>y</P>", '<p class="b&#32;">y</p>', '<p class="b"id="x">y</p>', "<p class=b/>y</p>",
    "<p class>y</p>", '<p a="<div>" class="b">y</p>', "<p a\u00a0class='b'>y</p>", "<svg class='mk41 off'/>z", "<!--", "<p class='b",
    "<script>var t='</p>';</script>", "<SCRIPT>a</Script >", "<script>never ended", "<style>p {}</style>", "<x-y:z a>u</x-y:z>",
    "&copy", "<a href=/x/ class=b>v</a>", "</div></div>", "<![CDATA[x]]>",
]


def test_all_markup_is_read_as_the_standard_parser_reads_it():
    shown = lambda node: (node.tag, node.attrs, [shown(c) if isinstance(c, dom.Node) else (str(c), c.raw) for c in node.children])
    for odd in MARKUP:
        page = f'<main><p class="b">{odd}</p>{odd}<div class="g">a{odd}<p>b</p></div>{odd}</main><p class="b">c</p>'
        tree = dom.Node("#document", {})
        standard = dom._TreeBuilder(tree)
        standard.feed(page)
        standard.close()
        standard.end_text()
        assert shown(dom.parse(page)) == shown(tree), odd
        wanted = [("p", "b"), ("div", "g"), ("p", "")]
        expected = {key: [shown(x) for x in dom.iter_elements(tree) if (x.tag, x.attrs.get("class")) == key] for key in wanted}
        assert {key: [shown(x) for x in found] for key, found in dom.find_elements(page, wanted).items()} == expected, odd


def test_only_selected_elements_are_built_and_ordinary_markup_skips_the_standard_parser(monkeypatch):
    built, fed = [], []

    class Counted(dom.Node):
        def __init__(self, tag, attrs):
            built.append(tag)
            super().__init__(tag, attrs)

    monkeypatch.setattr(dom, "Node", Counted)
    monkeypatch.setattr(dom.HTMLParser, "feed", lambda self, rest: fed.append(rest))
    page = "<!DOCTYPE html><ul><li id='1'>x</li></ul><!-- y --><div class='g'><p>a</p>b</div><span class='z'>c</span>\n"
    assert dom.detail_fields(page, "h", ["p"], "g")["cells"] == [{"text": "a", "absent": False}, {"text": "b", "absent": False}]
    assert built == ["div", "p"]
    assert fed == ["\n"]


def test_pages_are_read_a_few_at_a_time():
    frames = [pd.DataFrame({"page_id": range(n)}) for n in (0, 1, 450)]
    parts = list(P.few_at_once(iter(frames), 200))
    assert [len(part) for part in parts] == [1, 200, 200, 50]
    assert pd.concat(parts)["page_id"].tolist() == [0, *range(450)]


def test_records_from_pages(spark):
    ts = dt.datetime(2023, 6, 1, 10, 0)
    detail = spark.createDataFrame(
        [(1, "https://imoveis.example/imovel/1", ts, 200, DETAIL), (2, "u2", ts, None, None), (3, "u3", ts, 200, "<p>x</p>")],
        "page_id long, url string, fetched_at timestamp, status int, html string",
    )
    read = P.read_detail_pages(detail)
    rec = P.stamp_day(P.assemble_records(read)).collect()
    assert len(rec) == 1
    r = rec[0]
    assert r["snapshot_date"] == "01/06/2023"
    assert r["address_raw"] == "['Rua das Flores', ' Itaim Bibi', ' São Paulo/SP']"
    assert r["neighbourhood_raw"] == "ItaimBibi"
    assert r["price_raw"] == "R$ 850.000"
    assert r["features_raw"] == "['72 m²', 'bare', 'Portaria24h', 'Não - Mobiliado', 'A & B']"
    errors = {(e["page_id"], e["field"]) for e in P.extraction_errors(read).collect()}
    assert errors == {(2, "page"), (3, "address"), (3, "neighbourhood"), (3, "price"), (3, "features")}
    search = spark.createDataFrame(
        [(7, "https://imoveis.example/venda?secao=0&pagina=1", ts, SEARCH)],
        "page_id long, url string, fetched_at timestamp, html string",
    )
    s = P.read_search_pages(search)
    assert [tuple(x) for x in P.listing_links(s).select("pos", "url").collect()] == [
        (1, "https://imoveis.example/imovel/1"),
        (2, "https://imoveis.example/imovel/1"),
    ]
    urls = [x["url"] for x in P.expand_page_urls(s).orderBy("page_no").collect()]
    assert urls == [f"https://imoveis.example/venda?secao=0&pagina={n}" for n in (1, 2, 3)]
