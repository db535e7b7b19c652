"""Check reports against hand-calculated results for a small export of synthetic users and posts."""

import math
from datetime import datetime

import pytest

from segmentry.plans import catalogue
from tests.support.compare import assert_same_rows
from tests.support.made_up import make_dump_line, format_tags, write_export

# Reputation ranges from 0 to 100 and the other counters are 0, so each feature vector is (Reputation / 100, 0, 0).
# Lines 1 to 12 are assigned to cluster 0. Lines 13 and 14 share an account and are assigned to cluster 1.
USERS = [
    *[
        make_dump_line(Id=f"u{n}", AccountId=n, CreationDate="2010-01-01")
        for n in range(1, 12)
    ],
    make_dump_line(
        Id="u12",
        AccountId=12,
        Reputation=24,
        CreationDate="2011-01-01",
        LastAccessDate="2016-12-20",
    ),
    make_dump_line(
        Id="u13",
        AccountId=13,
        Reputation=80,
        CreationDate="2011-01-01",
        LastAccessDate="2016-12-27",
    ),
    make_dump_line(Id="u14", AccountId=13, Reputation=100, DisplayName="Top"),
    make_dump_line(Id="u15", AccountId=15, Reputation="n/a"),
    make_dump_line(Id="u16"),
    "",
    "",
    "</users>",
]
# User u1 is in the scala cluster overall and in 2015, and in the java cluster in 2016.
POSTS = [
    make_dump_line(
        OwnerUserId="u1", CreationDate="2015-01-01", Tags=format_tags("scala", "sql")
    ),
    make_dump_line(
        OwnerUserId="u1", CreationDate="2015-06-01", Tags=format_tags("Scala", "scala")
    ),
    make_dump_line(
        OwnerUserId="u1", CreationDate="2016-01-01", Tags=format_tags("java", "sql")
    ),
    make_dump_line(
        OwnerUserId="u13", CreationDate="2015-01-01", Tags=format_tags("php", "css")
    ),
    make_dump_line(
        OwnerUserId="u16",
        CreationDate="2016-01-01",
        Tags=format_tags("php", "sql", "css"),
    ),
    make_dump_line(OwnerUserId="u99", Tags=format_tags("java", "")),
    make_dump_line(OwnerUserId="u98", PostTypeId=2, Tags=format_tags("java", "css")),
    make_dump_line(Id=8),
]
# After these updates, account 1 is in cluster 1 and account 13 is in cluster 0. Account 50 is new.
USERS_FEED = [
    (1, 1, datetime(2017, 1, 9), make_dump_line(AccountId=1, Reputation=90)),
    (2, 2, datetime(2017, 1, 3), make_dump_line(AccountId=1, Reputation=5)),
    (3, 2, None, make_dump_line(AccountId=13, Reputation=0)),
    (4, 2, None, make_dump_line(AccountId=50, Reputation=400)),
    (5, 2, None, make_dump_line(AccountId=2, Reputation="n/a")),
]
CENTROIDS = [
    ("100110", 4, cluster, [x, 0.0, 0.0])
    for cluster, x in enumerate([0.0, 1.0, 4.0, 9.0])
] + [
    ("language", 3, cluster, [100.0 * (dim == cluster) for dim in range(3)])
    for cluster in range(3)
]

LOG_VALUES = [0.0] * 11 + [math.log(25), math.log(81), math.log(101)]
MEAN_LOG = sum(LOG_VALUES) / 14
STDDEV_LOG = math.sqrt(sum(log**2 for log in LOG_VALUES) / 14 - MEAN_LOG**2)

EXPECTED_REPORTS = {
    "segment_summary": [
        (0, "Reputation", 12, 0.0, 2.0, 0.0, 24.0, 24 / 204),
        (1, "Reputation", 2, 80.0, 90.0, 90.0, 100.0, 180 / 204),
        *[
            (0, feature, 12, 0.0, 0.0, 0.0, 0.0, None)
            for feature in ("Views", "UpVotes")
        ],
        *[
            (1, feature, 2, 0.0, 0.0, 0.0, 0.0, None)
            for feature in ("Views", "UpVotes")
        ],
    ],
    "segment_exemplars": [
        *[(0, n, n, str(n), None, 0.0) for n in range(1, 11)],
        (1, 1, 14, "13", "Top", 0.0),
        (1, 2, 13, "13", None, 0.2),
    ],
    "segment_outliers": [(12, "12", 0, 0.24, 0.24 / math.sqrt(12))],
    "segment_cohorts": [
        (2010, 0, 11, 1.0, None),
        (2011, 0, 1, 0.5, 5.0),
        (2011, 1, 1, 0.5, -2.0),
        (-1, 1, 1, 1.0, None),
    ],
    "segment_crosstab": [
        (0, 0, 1, 1 / 12),
        (0, -1, 11, 11 / 12),
        (1, 2, 1, 0.5),
        (1, -1, 1, 0.5),
    ],
    "segment_top_tags": [
        (0, 1, "sql", 1, 2.0),
        (2, 1, "css", 2, 2.0),
        (2, 2, "sql", 1, 1.0),
    ],
    "segment_migration": [(0, 0, 11), (0, 1, 1), (1, 0, 1), (-1, 2, 1)],
    "language_segment_transitions": [
        (2015, -1, 0, 1),
        (2015, -1, 2, 1),
        (2016, 0, 1, 1),
        (2016, 2, -1, 1),
        (2016, -1, 2, 1),
    ],
    "dump_line_audit": [
        ("users", "kept", 14, 14, 1),
        ("users", "bad_value", 1, 1, 15),
        ("users", "no_key", 1, 1, 16),
        ("users", "blank", 2, 1, 17),
        ("users", "no_attributes", 1, 1, 19),
        ("posts", "kept", 6, 6, 1),
        ("posts", "not_question", 1, 1, 7),
        ("posts", "no_key", 1, 1, 8),
    ],
    "repeated_accounts": [("13", 2, 2, 2, 13, 14)],
    "orphan_askers": [("u16", 1, "no_account"), ("u99", 1, "no_user")],
    "tag_cooccurrence": [
        ("scala", "sql", 1, 1 / 4),
        ("java", "sql", 1, 1 / 4),
        ("css", "php", 2, 1.0),
        ("css", "sql", 1, 1 / 4),
        ("php", "sql", 1, 1 / 4),
    ],
    "wide_tag_profile": [
        ("u1", "scala", 0, 2, 50.0),
        ("u1", "sql", 3, 2, 50.0),
        ("u16", "sql", 3, 1, 100.0),
    ],
    "feature_log_standardize": [
        (n, str(min(n, 13)), (log - MEAN_LOG) / STDDEV_LOG, 0.0, 0.0, 0.0)
        for n, log in enumerate(LOG_VALUES, start=1)
    ],
}


@pytest.fixture(scope="module")
def export(spark, tmp_path_factory):
    tables = {
        "users_dump": list(enumerate(USERS, start=1)),
        "posts_dump": list(enumerate(POSTS, start=1)),
        "users_feed": USERS_FEED,
        "start_centroids": CENTROIDS,
        "tag_vocabulary": [("scala", 0), ("sql", 3), ("unused", 4)],
    }
    return write_export(spark, tmp_path_factory.mktemp("by-hand"), tables)


@pytest.mark.parametrize("name", EXPECTED_REPORTS)
def test_report_matches_expected_rows(spark, export, name):
    assert_same_rows(catalogue()[name](spark, export), EXPECTED_REPORTS[name])
