SELECT * FROM reddit_posts
