"""roadlens: road-collision analytics on Spark DataFrames.

Reports over crash, vehicle, person, property-damage and charge tables, the operators
they are built from, data-quality profiles, CSV import and export, and streaming jobs
that keep current tables up to date as crash reports arrive.
"""

__version__ = "0.1.0"
