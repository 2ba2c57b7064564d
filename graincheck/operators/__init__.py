"""Generic operators over any DataFrame: checks, profiles, suites, repairs, bags and sketches."""
