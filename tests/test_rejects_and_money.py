"""Rejected actor numbers and the films' money, with expected values."""

from lakeshape.plans import actors, refine
from lakeshape.plans.harvest import promote_api_movies


def test_rejected_number_cells(spark, tmp_out):
    lines = ["Actor,Total Gross,Number of Movies,Average per Movie,#1 Movie,Gross", '"A, B", 10.5 ,3.9,n/a,Film,1e3', 'C,"1,000",,NaN', "D,1,2,3,E,-4."]
    rows = [("f.csv", i, line) for i, line in enumerate(lines, 1)]
    spark.createDataFrame(rows, "file_name string, line_no int, line string").write.parquet(f"{tmp_out}/in/actor_lines.parquet")
    found = {(r.line_no, r.column_name, r.value) for r in actors.load_actors(spark, f"{tmp_out}/in").collect()}
    assert found == {(2, "average", "n/a"), (3, "total_gross", "1,000"), (3, "movies", ""), (3, "average", "NaN"), (3, "gross", None)}
    actors.write_actors(spark, f"{tmp_out}/in", f"{tmp_out}/out")
    typed = {r.actor: (r.total_gross, r.movies, r.average, r.gross) for r in spark.read.parquet(f"{tmp_out}/out/actors").collect()}
    assert typed == {"A, B": (10.5, 3, None, 1000), "C": (None, None, None, None), "D": (1, 2, 3, -4)}
    assert spark.read.parquet(f"{tmp_out}/out/actor_rejects").count() == 5


def test_money_of_both_catalogues(spark, root):
    rows = refine.financial_dimension(spark, root).collect()
    assert len({(r.source, r.film_id) for r in rows}) == len(rows)
    films = promote_api_movies(spark, root).collect()
    order = lambda r: (r.ingest_year, r.ingest_month, r.ingest_day, r.run_id, r.feed == "discover/movie")
    latest = {str(r.id): r for r in sorted(films, key=order)}
    api = {r.film_id: (r.budget, r.revenue, r.profit) for r in rows if r.source == "api"}
    assert api == {k: (r.budget, r.revenue, r.revenue - r.budget if r.revenue and r.budget else None) for k, r in latest.items()}
    assert all((r.budget, r.revenue, r.profit) == (None, None, None) for r in rows if r.source == "csv")
