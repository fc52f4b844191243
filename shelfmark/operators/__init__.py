"""DataFrame operators: catalogue construction, audits, waivers,
statistics and decision routing. Each is a function of DataFrames."""
