"""Extraction from hand-written result pages (all markup and adverts are made up for the test)."""

import random

import pyarrow as pa

CARD = """<div itemprop="item">
  <meta itemprop="mainEntityOfPage" content="https://listings.example/ad/1">
  <meta itemprop="price" content="300000.00">
  <a class="url-title-d" title="ŠMARJE-SAP, CENTER"><h2>unused</h2></a>
  <span class="tipi">Vrstna</span>
  <p itemprop="description">Quiet <b>street</b></p>
  <ul itemprop="disambiguatingDescription">
    <li><img src="/i/velikost.svg">120,00 m²</li>
    <li><img data-src="/i/leto.svg">1995</li>
    <li><img src="/i/zemljisce.svg">1.250 m²</li>
    <li><img src="/i/velikost.svg">999 m²</li>
  </ul>
  <h6>300.000,00 €</h6>
</div>"""

PAGE = ('<html><head><title>Oglasi</title></head><body><ul data-pages="3"></ul>' + CARD
        # No URL at all: dropped.
        + '<div itemprop="item"><a class="url-title-m"><h2>NO URL</h2></a></div>'
        # Repeated URL on the same page: dropped.
        + CARD.replace("ŠMARJE-SAP", "REPEAT")
        # Unclosed card with a data-href URL, text price and a nested div.
        + '<div itemprop="item"><div class="property-details" data-href=" https://listings.example/ad/2 "></div>'
          '<a class="url-title-m"><h2>KRANJ, ob reki</h2></a><h6>Cena po dogovoru</h6>'
        + '</body></html>')


def test_page_yield_matches_brute_force(spark):
    from estatelens.operators.crawl import page_yield
    rng = random.Random(5)
    # Made-up cards: run r2 holds most pages; URLs repeat within and across runs, some are blank.
    cards, order = [], 0
    for page in range(60):
        run = "r1" if page < 10 else "r2"
        for pos in range(rng.randint(0, 6)):
            order += 1
            url = rng.choice([f"https://x/{rng.randint(0, 40)}/", " ", None])
            cards.append((run, f"p{page:02d}", order, url))
    master = [("r0", f"https://x/{i}/") for i in range(0, 40, 5)] + [("r2", "https://x/1/")]
    got = {r["page_id"]: (r["cards"], r["new_cards"], r["new_in_run"]) for r in page_yield(
        spark.createDataFrame(cards, "run_id string, page_id string, order long, url string"),
        spark.createDataFrame(master, "run_id string, url string")).collect()}
    first_run = {}
    for run, url in master:
        first_run[url] = min(first_run.get(url, run), run)
    expected, seen, running = {}, set(), {}
    for run, page, _, url in sorted(cards, key=lambda c: c[2]):
        key = url.strip() if url and url.strip() else None
        is_new = key is not None and first_run.get(key, run) >= run and (run, key) not in seen
        if key is not None:
            seen.add((run, key))
        n, k = expected.get(page, (0, 0, run))[:2]
        expected[page] = (n + 1, k + int(is_new), run)
    for page in sorted(expected):
        n, k, run = expected[page]
        running[run] = running.get(run, 0) + k
        expected[page] = (n, k, running[run])
    assert got == expected
