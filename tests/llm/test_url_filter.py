"""URL rules by a plain restatement, and the character model on held-out URLs."""

import random

from sparkworks.llm.url_filter import RULES, judge_urls


def plain(url):
    if not url or "://" not in url:
        return "", "", None
    rest = url.split("://", 1)[1]
    cut = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
    host = "".join(c.lower() if "A" <= c <= "Z" else c for c in rest[:cut])
    tail = rest[cut:]
    path = tail[: min([tail.find(c) for c in "?#" if c in tail], default=len(tail))]
    fits = [r for r in RULES if (host == r.split("/", 1)[0] or host.endswith("." + r.split("/", 1)[0])) and path.startswith("/" + r.split("/", 1)[1])]
    return host, path, max(fits, key=len, default=None)


def test_rules_and_model(spark):
    rng = random.Random(4)
    good, bad = ["garden", "school", "library"], ["casino", "lottery", "jackpot"]
    urls = [None, "", "x.com/a", "HTTP://WWW.Example.COM/en/1", "a://b://c.com/", "http://com", "http://a.example.com/en/?q", "https://É.net/es/#x", "https://b.net?/fr/", "http://x.com:80/"]
    urls += [f"http://{rng.choice(good)}{k}.com/{rng.choice(good)}" for k in range(300)]
    urls += [f"http://{rng.choice(bad)}{k}.net/{rng.choice(['es', 'fr'])}/{rng.choice(bad)}" for k in range(300)]
    held = [(f"http://{rng.choice(words)}.org/{rng.choice(words)}-{rng.choice(words)}", verdict) for words, verdict in ((good, "allow"), (bad, "block")) for _ in range(50)]
    rows = list(enumerate([*urls, *(u for u, _ in held)]))
    pages = spark.createDataFrame([(k, u, "x") for k, u in rows], "page_id long, url string, host string")
    found = {r.page_id: r for r in judge_urls(pages, RULES).collect()}
    assert len(found) == len(rows)
    for k, url in rows:
        assert (found[k].host, found[k].path, found[k].rule) == plain(url), url
        assert found[k].verdict == RULES.get(found[k].rule, found[k].verdict)
    right = sum(found[len(urls) + k].verdict == verdict for k, (_, verdict) in enumerate(held))
    assert right >= 95
    assert judge_urls(pages.limit(0), RULES).count() == 0
    assert {r.verdict for r in judge_urls(pages.where("page_id < 2"), RULES).collect()} == {"allow"}
