"""DataFrame-to-DataFrame operators over the canonical traffic table.

filters   report filters: dates, device clean-up and allow-list, facets, search
metrics   headline figures, trends, mixes and rankings of filtered traffic
features  cohort page roll-up, ratios, sanitising, log-scaling, standardising
segments  MLlib k-means segments, ranks, labels, actions, cost per k
quality   column profiles, role report, repeated rows, copied files, title variants
sketches  approximate distinct counts, heavy-hitter pages, duration quantiles
views     saved report views evaluated together in one scan
reports   formatted headline cards and insight sentences
sequence  ordered numbering without funnelling rows into one task
staging   materialising multi-use intermediates in the checkpoint folder
"""
