"""The whole day on kept state: what every table looks like afterwards, and that a second run changes nothing."""

from __future__ import annotations

from datetime import timedelta

from pressroom.config import Settings
from pressroom.plans import daily_cycle
from pressroom.plans.context import JobContext
from pressroom.sources.versions import TableVersions


def _by_id(df):
    return {r.news_id: r for r in df.collect()}


def test_a_day_builds_on_its_own_tables_and_a_second_run_adds_nothing(spark, data_root, tmp_path):
    base, as_of = str(data_root / "sf0.01"), Settings().as_of
    before = JobContext(spark, base).tables
    old_articles, old_links = _by_id(before.published_news), {r.source_url for r in before.raw_news.select("source_url").collect()}

    first = _by_id(daily_cycle.daily_cycle(spark, base, str(tmp_path)))
    after = JobContext(spark, base, versions=TableVersions(spark, str(tmp_path))).tables
    raw, urls = _by_id(after.raw_news), _by_id(after.sitemap_urls)
    assert len(raw) > before.raw_news.count() and len(raw) == after.raw_news.count()
    assert not [r for r in raw.values() if r.status in ("pending", "approved")]
    assert [r for r in raw.values() if r.source_url not in old_links]

    assert set(old_articles) <= set(first) and 0 < len(set(first) - set(old_articles)) <= 3
    archived = _by_id(after.expired_news)
    for news_id, row in first.items():
        old = old_articles.get(news_id)
        if old is None:
            assert raw[news_id].status == "published" and row.publication_status == "published"
            assert row.is_indexable and row.sitemap_status == "published" and row.url.endswith(news_id[:8])
        elif old.publication_status == "published" and old.published_at.astimezone(as_of.tzinfo) + timedelta(days=30) <= as_of:
            assert (row.publication_status, row.expired_at.astimezone(as_of.tzinfo)) == ("expired", as_of)
            assert news_id in archived
        else:
            assert (row.publication_status, row.expired_at) == (old.publication_status, old.expired_at)
        if row.publication_status == "expired" and row.url:
            assert row.sitemap_status != "published" and not row.is_indexable
        assert (row.url is None) == (news_id not in urls)

    again = _by_id(daily_cycle.daily_cycle(spark, base, str(tmp_path)))
    assert again == first
    rerun = JobContext(spark, base, versions=TableVersions(spark, str(tmp_path))).tables
    assert _by_id(rerun.raw_news.drop("updated_at")) == _by_id(after.raw_news.drop("updated_at"))
    assert rerun.sitemap_urls.count() == len(urls)


def test_tables_switch_together_and_changes_win_over_the_base(spark, tmp_path):
    def rows(pairs):
        return spark.createDataFrame(pairs, "news_id string, n int")

    def path(table, run, table_rows):
        target = f"{tmp_path}/{table}/run={run}/v=0"
        table_rows.write.parquet(target)
        return target

    versions, original = TableVersions(spark, f"{tmp_path}/state"), {"one": rows([("a", 1), ("b", 1)]), "two": rows([("x", 1)])}
    assert versions.tables(original.get) == {}
    versions.switch([("one", False, path("one_changes", 1, rows([("b", 2), ("c", 2)])))])
    last = path("one_changes", 2, rows([("c", 3)]))
    # a written file counts only once a manifest lists it
    state = {t: dict(map(tuple, df.collect())) for t, df in versions.tables(original.get).items()}
    assert state == {"one": {"a": 1, "b": 2, "c": 2}}
    versions.switch([("one", False, last), ("two", True, path("two", 2, rows([("y", 5)])))])
    state = {t: dict(map(tuple, df.collect())) for t, df in TableVersions(spark, f"{tmp_path}/state").tables(original.get).items()}
    assert state == {"one": {"a": 1, "b": 2, "c": 3}, "two": {"y": 5}}
