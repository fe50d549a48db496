"""A hand-made shopping log with known answers (made up for the tests).

It covers window edges, duplicate rows, median fills, the snapshot choice, a
repeat buyer, a buyer without a candidate row, score ties and a score equal
to the threshold. Cut-off 2016-03-31, windows 15/3/2/1 days, horizon 5 days.
"""

import datetime as dt

from cartcast.sources.tables import ACTION_SCHEMA, PRODUCT_SCHEMA, REVIEW_SCHEMA, SCORE_SCHEMA, USER_SCHEMA

D = dt.date
T = dt.datetime

USERS = [
    (1, "26-35岁", 0, 3, D(2015, 1, 1)),
    (2, "-1", 2, 5, D(2014, 6, 30)),
    (3, None, None, 2, None),
    (4, "56岁以上", 1, 4, D(2013, 12, 31)),
]

PRODUCTS = [(10, 1, 1, 1, 8, 100), (11, -1, 2, -1, 8, 101), (12, -1, -1, -1, 8, 100)]

REVIEWS = [
    (D(2016, 3, 21), 10, 2, 0, 0.0),
    (D(2016, 3, 21), 11, 3, 1, 0.1),
    (D(2016, 3, 28), 10, 3, 1, 0.05),
    (D(2016, 4, 4), 10, 4, 1, 0.04),
]

ACTIONS = [
    (2, 11, T(2016, 2, 10, 10, 0, 0), None, 4, 8, 101),
    (1, 10, T(2016, 3, 15, 23, 59, 59), None, 4, 8, 100),
    (1, 10, T(2016, 3, 16, 0, 0, 0), None, 1, 8, 100),
    (3, 12, T(2016, 3, 20, 9, 0, 0), None, 4, 8, 100),
    (4, 20, T(2016, 3, 25, 8, 0, 0), None, 3, 5, 200),
    (4, 20, T(2016, 3, 25, 8, 1, 0), None, 5, 5, 200),
    (1, 10, T(2016, 3, 28, 0, 0, 0), None, 1, 8, 100),
    (2, 11, T(2016, 3, 29, 12, 0, 0), None, 1, 8, 101),
    (4, 20, T(2016, 3, 30, 7, 0, 0), 216, 6, 5, 200),
    (4, 20, T(2016, 3, 30, 7, 0, 0), 216, 6, 5, 200),
    (5, 13, T(2016, 3, 30, 11, 0, 0), None, 1, 8, 102),
    (1, 10, T(2016, 3, 30, 23, 59, 59), None, 2, 8, 100),
    (1, 10, T(2016, 3, 31, 0, 0, 0), None, 4, 8, 100),
    (2, 11, T(2016, 4, 1, 10, 0, 0), None, 4, 8, 101),
    (2, 11, T(2016, 4, 2, 10, 0, 0), None, 4, 8, 101),
    (5, 13, T(2016, 4, 2, 15, 0, 0), None, 4, 8, 102),
    (4, 10, T(2016, 4, 3, 18, 0, 0), None, 4, 8, 100),
    (3, 12, T(2016, 4, 5, 0, 0, 0), None, 4, 8, 100),
]

SCORES = [
    (D(2016, 3, 31), 1, 10, 0.9),
    (D(2016, 3, 31), 1, 11, 0.9),
    (D(2016, 3, 31), 2, 11, 0.3),
    (D(2016, 3, 31), 2, 12, 0.5),
    (D(2016, 3, 31), 3, 12, 0.04),
    (D(2016, 3, 31), 5, 13, 0.039),
    (D(2016, 3, 31), 6, 10, 0.2),
]


def frames(spark):
    return (spark.createDataFrame(ACTIONS, ACTION_SCHEMA), spark.createDataFrame(USERS, USER_SCHEMA),
            spark.createDataFrame(PRODUCTS, PRODUCT_SCHEMA), spark.createDataFrame(REVIEWS, REVIEW_SCHEMA),
            spark.createDataFrame(SCORES, SCORE_SCHEMA))
