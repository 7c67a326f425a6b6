SELECT * FROM author_clusters
