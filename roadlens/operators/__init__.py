"""DataFrame operators the reports are built from: de-duplication, ranking, pair counting,
data-quality profiles, approximate sketches and graph components."""
