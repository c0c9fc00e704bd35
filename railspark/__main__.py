from railspark.cli import main

main()
