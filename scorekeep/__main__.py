from scorekeep.cli import main

main()
