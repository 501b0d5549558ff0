"""Operators over keyed rows: converters, filters, reducers, write logs, user code and sketches."""
