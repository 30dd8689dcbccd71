-- Each feed's AI keywords.
SELECT 'posts' AS feed, unnest(['ai', 'artificial intelligence', 'machine learning', 'deep learning',
    'neural network', 'nlp', 'computer vision', 'tensorflow', 'pytorch']) AS keyword
UNION ALL
SELECT 'repos', unnest(['machine learning', 'artificial intelligence', 'deep learning', 'neural',
    'tensorflow', 'pytorch', 'opencv', 'nlp'])
UNION ALL
SELECT 'coins', unnest(['ai', 'artificial', 'machine', 'neural', 'deep', 'learning', 'intelligence', 'bot',
    'automated', 'algorithm', 'compute'])
