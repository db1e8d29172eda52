"""Text features, classifiers, latent components and clustering.

Row-level data stays distributed in Spark. Only fixed-size parameters (a vocabulary, projection
directions, cluster centres, a capped sample) are collected to the driver and sent to executors.
"""
