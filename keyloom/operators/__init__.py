"""DataFrame transformations over keyed tables. Operators never modify stored tables."""
