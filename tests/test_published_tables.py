"""Tables that later jobs find again are published by a small file that names them."""

import pytest

from citylens.plans import catalog
from citylens.sources import filesystem


def test_the_last_published_target_counts(tmp_folder):
    versions = tmp_folder + "/versions"
    assert filesystem.published(versions) is None
    for target in ("s3a://bucket/a", "s3a://bucket/b"):
        filesystem.publish(versions, target)
        assert filesystem.published(versions) == target


def test_a_second_conversion_replaces_the_first(spark, data_root, tmp_folder):
    with pytest.raises(FileNotFoundError):
        catalog.city_table(spark, tmp_folder)
    data = data_root + "/sf0.001"
    first = catalog.convert_city_text_to_table(spark, data)
    second = catalog.convert_city_text_to_table(spark, data)
    current = catalog.city_table(spark, data)
    assert set(current.inputFiles()) == set(second.inputFiles()) != set(first.inputFiles())
    assert sorted(map(str, first.collect())) == sorted(map(str, current.collect()))
