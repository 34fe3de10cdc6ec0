"""Reading the catalogue's CSV files: header binding, quoting and file order."""

from __future__ import annotations

import os
import tempfile

from reelstat.operators.cleaning import CleanTables
from reelstat.sources import read_raw_sources

FILES = {
    # Made-up catalogue rows for the test, with awkward quoting.
    "movies.csv": 'genres,movieId,title\nDrama,1,"Harbor, The (1995)"\n"Comedy|Drama",2,"Say ""Hi"" (2001)"\nAction,1,Later (2002)\n',
    "ratings.csv": "userId,movieId,rating,timestamp\n1,1,4.0,100\n1,1,3.0,100\n2,2,NaN,200\n2,2,4.5,300\n",
    "tags.csv": 'userId,movieId,tag,timestamp\n1,1,"multi\nline, tag",100\n1,2,NA,100\n',
    "links.csv": 'movieId,imdbId,tmdbId\n1,0012345,\n1.0,9,9\nabc,1,1\n2,"00\n77",5\n',
    "genome-tags.csv": "tagId,tag\n1, Noir \n2,epic\n",
    "genome-scores.csv": "movieId,tagId,relevance\n1,1,0.5\n1,2,1.2\n",
}


def test_csv_sources_clean_like_the_tables(spark):
    folder = tempfile.mkdtemp(prefix="reelstat-csv-")
    for name, text in FILES.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
            fh.write(text)
    raw = read_raw_sources(spark, folder, fmt="csv")
    assert [r.line_no for r in raw["movies"].orderBy("line_no").collect()] == [1, 2, 3]
    t = CleanTables(raw)
    assert sorted(tuple(r) for r in t.movies.collect()) == [(1, "Harbor, The", 1995), (2, 'Say "Hi"', 2001)]
    assert [(r.userId, float(r.rating)) for r in t.ratings.orderBy("ratingId").collect()] == [(1, 4.0), (2, 4.5)]
    assert [r.tag for r in t.tags.collect()] == ["multi\nline, tag"]
    assert sorted(tuple(r) for r in t.links.collect()) == [(1, "0012345", ""), (2, "00\n77", "5")]
    assert sorted(tuple(r) for r in t.genome_tags.collect()) == [(1, "Noir"), (2, "epic")]
    assert t.genome_scores.count() == 1
